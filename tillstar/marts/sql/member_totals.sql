-- The totals of every key in the facts; the four other keys of a row are null. A mean is cut to
-- millionths by integer division, which cannot carry it across a half cent, and then rounded.
WITH sums AS (
    SELECT
        customer_key, seller_key, product_key, store_key, supplier_key,
        count(*) AS order_count,
        sum(sale_quantity)::BIGINT AS total_units_sold,
        sum(product_reviews)::BIGINT AS total_reviews,
        round(sum(amount), 2) AS revenue,
        (sum(amount) * 1000000)::BIGINT // count(amount) AS check_micros,
        (sum(try_cast(product_rating AS DECIMAL(18, 6))) * 1000000)::BIGINT
            // count(product_rating) AS rating_micros,
        (sum(try_cast(product_price AS DECIMAL(18, 6))) * 1000000)::BIGINT
            // count(product_price) AS price_micros
    FROM star_sales
    GROUP BY GROUPING SETS (customer_key, seller_key, product_key, store_key, supplier_key)
)
SELECT
    *,
    round(check_micros * 0.000001, 2)::DOUBLE AS avg_check,
    round(rating_micros * 0.000001, 2)::DOUBLE AS avg_rating,
    round(price_micros * 0.000001, 2)::DOUBLE AS avg_product_price
FROM sums
