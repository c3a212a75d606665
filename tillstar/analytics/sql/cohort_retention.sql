WITH sales AS (
    SELECT *, min(month_start) OVER (PARTITION BY sale_customer_id) AS cohort_month
    FROM star_sales
    WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT sale_customer_id) AS cohort_size FROM sales GROUP BY ALL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month_start)::INTEGER AS months_since,
    count(DISTINCT sale_customer_id) AS active_customers,
    cohort_size,
    active_customers / cohort_size AS retention,
    round(sum(amount), 2)::DOUBLE AS revenue
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month_start, cohort_size
