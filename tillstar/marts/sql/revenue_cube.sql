SELECT
    grouping(year_number, store_country, product_category)::INTEGER AS rolled_up,
    year_number,
    store_country,
    product_category,
    count(*) AS order_count,
    count(DISTINCT customer_key) AS customer_count,
    round(sum(amount), 2)::DOUBLE AS revenue
FROM (SELECT * REPLACE (year(sale_date)::INTEGER AS year_number) FROM star_sales)
GROUP BY CUBE (year_number, store_country, product_category)
HAVING order_count > 0
