-- The time report over each scope: the 'star', the 'records', and 'both' together.
WITH sales AS (
    SELECT unnest(['star', 'both']) AS scope, month_start, amount, false AS added
    FROM star_sales
    UNION ALL
    SELECT unnest(['records', 'both']), month_start, amount, true
    FROM record_sales
),
months AS (
    SELECT
        scope,
        month_start,
        round(sum(amount), 2) AS revenue,
        (sum(amount) * 1000000)::BIGINT // count(amount) AS mean_micros,
        count(*) AS order_count,
        count(*) FILTER (added) AS added_orders
    FROM sales
    GROUP BY ALL
)
SELECT
    scope,
    year(month_start) AS year_number,
    month(month_start) AS month_number,
    month_start,
    revenue::DOUBLE AS monthly_revenue,
    (sum(revenue) OVER (PARTITION BY scope, year_number))::DOUBLE AS yearly_revenue,
    lag(monthly_revenue) OVER (PARTITION BY scope ORDER BY month_start NULLS FIRST)
        AS previous_month_revenue,
    lag(monthly_revenue) OVER (PARTITION BY scope, month_number ORDER BY month_start)
        AS previous_year_same_month_revenue,
    round(mean_micros * 0.000001, 2)::DOUBLE AS avg_order_size,
    order_count,
    added_orders
FROM months
