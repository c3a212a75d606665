WITH days AS (
    SELECT sale_product_id, sale_date, coalesce(round(sum(amount), 2), 0) AS cents
    FROM star_sales
    WHERE sale_product_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    sale_product_id,
    sale_date,
    cents::DOUBLE AS revenue,
    (sum(cents) OVER (timeline RANGE INTERVAL 6 DAYS PRECEDING))::DOUBLE AS revenue_7d,
    (sum(cents) OVER (timeline RANGE INTERVAL 27 DAYS PRECEDING))::DOUBLE AS revenue_28d,
    (sum(cents) OVER this_year)::DOUBLE AS revenue_ytd
FROM days
WINDOW
    timeline AS (PARTITION BY sale_product_id ORDER BY sale_date),
    this_year AS (PARTITION BY sale_product_id, year(sale_date) ORDER BY sale_date)
