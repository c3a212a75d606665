SELECT
    store_key,
    count(*) AS order_count,
    count(*) FILTER (sale_quantity + sale_total_price + product_price IS NULL) AS incomplete,
    count(*) FILTER (
        abs(amount - try_cast(product_price AS DECIMAL(24, 6)) * sale_quantity) > 0.01
    ) AS total_mismatch,
    count(*) FILTER (sale_quantity < 0) AS negative_quantity,
    count(*) FILTER (sale_date < product_release_date) AS before_release,
    count(*) FILTER (sale_date > product_expiry_date) AS after_expiry
FROM star_sales
GROUP BY store_key
