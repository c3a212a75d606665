WITH products AS (
    SELECT
        product_key,
        revenue AS cents,
        row_number() OVER by_revenue AS revenue_rank,
        sum(revenue) OVER by_revenue AS through,
        sum(revenue) OVER () AS total
    FROM member_totals
    WHERE product_key IS NOT NULL AND revenue > 0
    WINDOW by_revenue AS (ORDER BY revenue DESC, product_key)
)
SELECT
    product_key,
    cents::DOUBLE AS revenue,
    revenue_rank,
    through::DOUBLE / total AS cumulative_share,
    CASE
        WHEN (through - cents) * 100 < total * 80 THEN 'A'
        WHEN (through - cents) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM products
