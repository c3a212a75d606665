SELECT record_id, customer_bk, seller_bk, product_bk, store_bk, supplier_bk
FROM hashed_records
