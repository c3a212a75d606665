SELECT *
FROM report_supplier_sales
WHERE revenue_rank <= 5
