-- The typed records and the stored dimension rows, with the hashes of their attributes.
WITH all_rows AS (
    FROM typed_records
    UNION ALL BY NAME FROM dwh_customer
    UNION ALL BY NAME FROM dwh_seller
    UNION ALL BY NAME FROM dwh_product
    UNION ALL BY NAME FROM dwh_store
    UNION ALL BY NAME FROM dwh_supplier
),
spelled AS (
    SELECT
        *,
        [
            CASE
                WHEN isnan(x) THEN 'NaN'
                WHEN isinf(x) THEN if(x > 0, 'Infinity', '-Infinity')
                WHEN x = 0 OR (abs(x) >= 1e-3 AND abs(x) < 1e7) THEN x::VARCHAR
                ELSE regexp_replace(
                    [
                        printf('%.' || digits || 'E', x) FOR digits IN range(1, 17)
                        IF printf('%.' || digits || 'E', x)::DOUBLE = x
                    ][1],
                    'E\+?(-?)0*',
                    'E\1'
                )
            END
            FOR x IN [product_price, product_weight, product_rating]
        ] AS doubles
    FROM all_rows
),
hashed AS (
    SELECT
        * EXCLUDE (doubles),
        [
            sha256(array_to_string([coalesce(part, '__NULL__') FOR part IN parts], '||'))
            FOR parts IN [
                [
                    customer_first_name, customer_last_name, customer_age::VARCHAR, customer_email,
                    customer_country, customer_postal_code, customer_pet_type, customer_pet_name,
                    customer_pet_breed
                ],
                [
                    seller_first_name, seller_last_name, seller_email, seller_country,
                    seller_postal_code
                ],
                [
                    product_name, product_category, doubles[1], product_quantity::VARCHAR,
                    pet_category, doubles[2], product_color, product_size, product_brand,
                    product_material, product_description, doubles[3], product_reviews::VARCHAR,
                    product_release_date::VARCHAR, product_expiry_date::VARCHAR
                ],
                [
                    store_name, store_location, store_city, store_state, store_country,
                    store_phone, store_email
                ],
                [
                    supplier_name, supplier_contact, supplier_email, supplier_phone,
                    supplier_address, supplier_city, supplier_country
                ]
            ]
        ] AS hashes
    FROM spelled
)
SELECT
    * EXCLUDE (hashes),
    hashes[1] AS customer_bk,
    hashes[2] AS seller_bk,
    hashes[3] AS product_bk,
    hashes[4] AS store_bk,
    hashes[5] AS supplier_bk
FROM hashed
