SELECT *
FROM report_time_sales
ORDER BY month_start NULLS FIRST
LIMIT 10
