SELECT * EXCLUDE (customer_key, seller_key, product_key, store_key, supplier_key)
FROM hashed_rows
WHERE record_id IS NOT NULL
