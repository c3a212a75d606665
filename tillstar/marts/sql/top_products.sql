SELECT *
FROM report_product_sales
WHERE sales_rank <= 10
