SELECT
    dense_rank() OVER (ORDER BY store_bk) AS store_key,
    store_name, store_location, store_city, store_state, store_country, store_phone, store_email,
    store_bk
FROM hashed_records
QUALIFY record_id = min(record_id) OVER (PARTITION BY store_bk)
