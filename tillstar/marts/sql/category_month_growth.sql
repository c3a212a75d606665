WITH totals AS (
    SELECT product_category, month_start, round(sum(amount), 2) AS cents
    FROM star_sales
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
),
span AS (
    SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)
    FROM totals
),
filled AS (
    SELECT product_category, month_start, sum(cents) AS cents
    FROM (
        FROM totals
        UNION ALL
        SELECT DISTINCT product_category, unnest((FROM span))::DATE, 0 FROM totals
    )
    GROUP BY ALL
)
SELECT
    product_category,
    month_start,
    cents::DOUBLE AS revenue,
    cents / nullif(lag(cents, 1) OVER timeline, 0) - 1 AS month_growth,
    cents / nullif(lag(cents, 12) OVER timeline, 0) - 1 AS year_growth
FROM filled
WINDOW timeline AS (PARTITION BY product_category ORDER BY month_start)
