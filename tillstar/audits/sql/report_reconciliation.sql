WITH reported AS (
    SELECT 'report_product_sales' AS table_name, order_count, total_revenue AS revenue
    FROM report_product_sales
    UNION ALL SELECT 'report_customer_sales', order_count, total_spent FROM report_customer_sales
    UNION ALL SELECT 'report_time_sales', order_count, monthly_revenue FROM report_time_sales
    UNION ALL SELECT 'report_store_sales', order_count, total_revenue FROM report_store_sales
    UNION ALL SELECT 'report_supplier_sales', order_count, total_revenue FROM report_supplier_sales
),
names AS (
    SELECT
        'report_' || unnest(['product', 'customer', 'time', 'store', 'supplier']) || '_sales'
            AS table_name
)
SELECT
    table_name,
    count(order_count) AS row_count,
    coalesce(sum(order_count), 0)::BIGINT AS order_count,
    coalesce(sum(revenue::DECIMAL(18, 2)), 0)::DOUBLE AS report_revenue,
    (SELECT coalesce(round(sum(amount), 2), 0) FROM star_sales)::DOUBLE AS fact_revenue,
    (
        coalesce(sum(revenue::DECIMAL(18, 2)), 0)
        - (SELECT coalesce(round(sum(amount), 2), 0) FROM star_sales)
    )::DOUBLE AS difference
FROM names LEFT JOIN reported USING (table_name)
GROUP BY table_name
