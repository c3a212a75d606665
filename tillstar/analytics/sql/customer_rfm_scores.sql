WITH customers AS (
    SELECT
        sale_customer_id,
        (max(max(sale_date)) OVER () - max(sale_date))::INTEGER AS recency_days,
        count(DISTINCT sale_date) AS purchase_days,
        coalesce(round(sum(amount), 2), 0)::DOUBLE AS revenue,
        count(*) OVER () AS n
    FROM star_sales
    WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY sale_customer_id
)
SELECT
    * EXCLUDE (n),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // n)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // n)::INTEGER AS monetary_score
FROM customers
