SELECT
    dense_rank() OVER (ORDER BY seller_bk) AS seller_key,
    seller_first_name, seller_last_name, seller_email, seller_country, seller_postal_code,
    seller_bk
FROM hashed_records
QUALIFY record_id = min(record_id) OVER (PARTITION BY seller_bk)
