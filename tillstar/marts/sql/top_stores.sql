SELECT *
FROM report_store_sales
WHERE revenue_rank <= 5
