WITH texts AS (
    SELECT
        *,
        [
            if(
                regexp_full_match(text, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)[[:space:]]*'),
                try_cast(trunc(try_cast(text AS DOUBLE)) AS INTEGER),
                NULL
            )
            FOR text IN [
                source_row_id, customer_age, product_quantity, sale_customer_id,
                sale_seller_id, sale_product_id, sale_quantity, product_reviews
            ]
        ] AS ints,
        [
            if(
                regexp_full_match(
                    text,
                    '[[:space:]]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)[[:space:]]*'
                ),
                try_cast(text AS DOUBLE),
                NULL
            )
            FOR text IN [product_price, sale_total_price, product_weight, product_rating]
        ] AS doubles,
        [
            if(
                regexp_full_match(text, '\d\d?/\d\d?/\d{4}'),
                try_strptime(text, '%m/%d/%Y')::DATE,
                NULL
            )
            FOR text IN [sale_date, product_release_date, product_expiry_date]
        ] AS dates
    FROM cleaned_records
)
SELECT * EXCLUDE (ints, doubles, dates) REPLACE (
    ints[1] AS source_row_id, ints[2] AS customer_age, ints[3] AS product_quantity,
    ints[4] AS sale_customer_id, ints[5] AS sale_seller_id, ints[6] AS sale_product_id,
    ints[7] AS sale_quantity, ints[8] AS product_reviews,
    doubles[1] AS product_price, doubles[2] AS sale_total_price,
    doubles[3] AS product_weight, doubles[4] AS product_rating,
    dates[1] AS sale_date, dates[2] AS product_release_date, dates[3] AS product_expiry_date
)
FROM texts
