-- Each report is read with one extra row of nulls, so that an empty one still shows its columns.
WITH padded AS (
    SELECT 'report_product_sales' AS table_name, to_json(line) AS line
    FROM (FROM report_product_sales UNION ALL BY NAME SELECT NULL AS product_key) AS line
    UNION ALL
    SELECT 'report_customer_sales', to_json(line)
    FROM (FROM report_customer_sales UNION ALL BY NAME SELECT NULL AS customer_key) AS line
    UNION ALL
    SELECT 'report_time_sales', to_json(line)
    FROM (FROM report_time_sales UNION ALL BY NAME SELECT NULL AS month_start) AS line
    UNION ALL
    SELECT 'report_store_sales', to_json(line)
    FROM (FROM report_store_sales UNION ALL BY NAME SELECT NULL AS store_key) AS line
    UNION ALL
    SELECT 'report_supplier_sales', to_json(line)
    FROM (FROM report_supplier_sales UNION ALL BY NAME SELECT NULL AS supplier_key) AS line
    UNION ALL
    SELECT 'report_product_quality', to_json(line)
    FROM (FROM report_product_quality UNION ALL BY NAME SELECT NULL AS product_key) AS line
)
SELECT
    table_name,
    column_name,
    list_position(json_keys(line), column_name) AS position,
    column_name IN (
        'product_category', 'customer_email', 'customer_country', 'previous_month_revenue',
        'previous_year_same_month_revenue', 'store_name', 'store_city', 'store_country',
        'supplier_name', 'supplier_country'
    ) AS nullable,
    count(*) FILTER (json_type(line, column_name) = 'NULL') - 1 AS null_count,
    NOT nullable AND null_count > 0 AS violated
FROM (SELECT *, unnest(json_keys(line)) AS column_name FROM padded)
GROUP BY table_name, column_name, position
