SELECT
    'product_rating_reviews' AS view_name,
    product_key AS row_key,
    unnest(['avg_rating', 'total_reviews']) AS measure,
    unnest([avg_rating, total_reviews]) AS measure_value
FROM report_product_sales
UNION ALL
SELECT 'customer_avg_check', customer_key, 'avg_check', avg_check
FROM report_customer_sales
UNION ALL
SELECT
    'time_monthly_yearly_trends',
    year_number * 100 + month_number,
    unnest(['monthly_revenue', 'yearly_revenue']),
    unnest([monthly_revenue, yearly_revenue])
FROM report_time_sales
UNION ALL
SELECT
    'time_revenue_comparison',
    year_number * 100 + month_number,
    unnest(['monthly_revenue', 'previous_month_revenue', 'previous_year_same_month_revenue']),
    unnest([monthly_revenue, previous_month_revenue, previous_year_same_month_revenue])
FROM report_time_sales
UNION ALL
SELECT 'time_avg_order_size', year_number * 100 + month_number, 'avg_order_size', avg_order_size
FROM report_time_sales
UNION ALL
SELECT 'store_avg_check', store_key, 'avg_check', avg_check
FROM report_store_sales
UNION ALL
SELECT 'supplier_avg_product_price', supplier_key, 'avg_product_price', avg_product_price
FROM report_supplier_sales
