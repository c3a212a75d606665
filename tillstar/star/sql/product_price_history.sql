WITH days AS (
    SELECT sale_product_id, sale_date AS valid_from, product_price
    FROM typed_records
    WHERE sale_product_id IS NOT NULL AND sale_date IS NOT NULL AND product_price IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY sale_product_id, sale_date)
),
changes AS (
    SELECT *, lag(product_price) OVER (PARTITION BY sale_product_id ORDER BY valid_from) AS earlier
    FROM days
    QUALIFY product_price IS DISTINCT FROM earlier
)
SELECT
    sale_product_id,
    (row_number() OVER timeline)::INTEGER AS version,
    valid_from,
    lead(valid_from) OVER timeline AS valid_to,
    valid_to IS NULL AS is_current,
    product_price,
    product_price / nullif(earlier, 0) - 1 AS price_change
FROM changes
WINDOW timeline AS (PARTITION BY sale_product_id ORDER BY valid_from)
