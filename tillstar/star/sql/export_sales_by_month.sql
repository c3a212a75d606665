SELECT
    year(month_start)::INTEGER AS year_number,
    month(month_start)::INTEGER AS month_number,
    count(*) AS order_count,
    sum(sale_quantity)::BIGINT AS total_units_sold,
    round(sum(amount), 2)::DOUBLE AS revenue
FROM star_sales
GROUP BY month_start
