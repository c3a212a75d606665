SELECT
    dense_rank() OVER (ORDER BY product_bk) AS product_key,
    product_name, product_category, product_price, product_quantity, pet_category, product_weight,
    product_color, product_size, product_brand, product_material, product_description,
    product_rating, product_reviews, product_release_date, product_expiry_date,
    product_bk
FROM hashed_records
QUALIFY record_id = min(record_id) OVER (PARTITION BY product_bk)
