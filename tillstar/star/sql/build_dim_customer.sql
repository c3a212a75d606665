SELECT
    dense_rank() OVER (ORDER BY customer_bk) AS customer_key,
    customer_first_name, customer_last_name, customer_age, customer_email, customer_country,
    customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed,
    customer_bk
FROM hashed_records
QUALIFY record_id = min(record_id) OVER (PARTITION BY customer_bk)
