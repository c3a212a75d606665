SELECT
    store_country,
    month_start,
    row_number() OVER (
        PARTITION BY store_country, month_start
        ORDER BY
            sum(sale_quantity) DESC NULLS LAST, round(sum(amount), 2) DESC NULLS LAST, product_key
    ) AS sales_rank,
    product_key,
    product_name,
    sum(sale_quantity)::BIGINT AS total_units_sold,
    round(sum(amount), 2)::DOUBLE AS revenue
FROM star_sales
GROUP BY store_country, month_start, product_key, product_name
QUALIFY sales_rank <= 10
