WITH stored AS (
    SELECT product_bk, product_key AS old_product_key
    FROM hashed_rows
    WHERE product_key IS NOT NULL
),
rebuilt AS (
    SELECT
        product_bk,
        row_number() OVER (ORDER BY product_bk) AS new_product_key,
        count(record_id) AS record_count
    FROM hashed_rows
    WHERE product_key IS NOT NULL OR record_id IS NOT NULL
    GROUP BY product_bk
)
SELECT
    product_bk,
    old_product_key,
    new_product_key,
    CASE
        WHEN old_product_key IS NULL THEN 'new'
        WHEN old_product_key = new_product_key THEN 'same'
        ELSE 'moved'
    END AS status,
    record_count
FROM rebuilt LEFT JOIN stored USING (product_bk)
