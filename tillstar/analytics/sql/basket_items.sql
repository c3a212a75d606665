-- Each product of each visit once.
SELECT DISTINCT
    dense_rank() OVER (ORDER BY sale_customer_id, store_key, date_key) AS basket,
    sale_product_id AS item
FROM dwh_fact
WHERE sale_customer_id IS NOT NULL AND date_key IS NOT NULL AND sale_product_id IS NOT NULL
