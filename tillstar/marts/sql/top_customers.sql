SELECT *
FROM report_customer_sales
WHERE spending_rank <= 10
