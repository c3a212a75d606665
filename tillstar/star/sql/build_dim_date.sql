SELECT DISTINCT
    strftime(sale_date, '%Y%m%d')::INTEGER AS date_key,
    sale_date,
    day(sale_date)::INTEGER AS day_of_month,
    month(sale_date)::INTEGER AS month_number,
    monthname(sale_date) AS month_name,
    quarter(sale_date)::INTEGER AS quarter_number,
    year(sale_date)::INTEGER AS year_number,
    weekofyear(sale_date)::INTEGER AS week_of_year
FROM typed_records
WHERE sale_date IS NOT NULL
