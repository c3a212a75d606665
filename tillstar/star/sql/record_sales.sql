-- The typed records with their exact amount and their month.
SELECT
    *,
    try_cast(sale_total_price AS DECIMAL(18, 6)) AS amount,
    date_trunc('month', sale_date)::DATE AS month_start
FROM typed_records
