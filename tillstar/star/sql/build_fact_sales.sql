-- Without loaded_at, which is the time of the run.
SELECT
    row_number() OVER (ORDER BY record_id) AS fact_sale_key,
    fact_sale_key AS raw_sale_key,
    source_row_id, sale_customer_id, sale_seller_id, sale_product_id,
    dense_rank() OVER (ORDER BY customer_bk) AS customer_key,
    dense_rank() OVER (ORDER BY seller_bk) AS seller_key,
    dense_rank() OVER (ORDER BY product_bk) AS product_key,
    dense_rank() OVER (ORDER BY store_bk) AS store_key,
    dense_rank() OVER (ORDER BY supplier_bk) AS supplier_key,
    strftime(sale_date, '%Y%m%d')::INTEGER AS date_key,
    sale_quantity,
    sale_total_price
FROM hashed_records
