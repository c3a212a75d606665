WITH uses AS (
    SELECT
        unnest(['date', 'customer', 'seller', 'product', 'store', 'supplier']) AS dimension,
        unnest([date_key, customer_key, seller_key, product_key, store_key, supplier_key]) AS key,
        amount,
        true AS used
    FROM star_sales
),
members AS (
    SELECT 'date' AS dimension, date_key AS key, true AS stored FROM dwh_date
    UNION ALL SELECT 'customer', customer_key, true FROM dwh_customer
    UNION ALL SELECT 'seller', seller_key, true FROM dwh_seller
    UNION ALL SELECT 'product', product_key, true FROM dwh_product
    UNION ALL SELECT 'store', store_key, true FROM dwh_store
    UNION ALL SELECT 'supplier', supplier_key, true FROM dwh_supplier
),
matches AS (
    SELECT *, key IS NOT NULL AND stored IS NULL AS orphan
    FROM uses FULL JOIN members USING (dimension, key)
)
SELECT
    dimension,
    count(DISTINCT key) FILTER (stored) AS member_count,
    count(*) FILTER (stored AND used IS NULL) AS unused_members,
    count(*) FILTER (stored AND used) AS matched_facts,
    count(*) FILTER (used AND key IS NULL) AS null_key_facts,
    count(*) FILTER (orphan) AS orphan_facts,
    count(DISTINCT key) FILTER (orphan) AS orphan_keys,
    coalesce(round(sum(amount) FILTER (orphan), 2), 0)::DOUBLE AS orphan_revenue
FROM unnest(['date', 'customer', 'seller', 'product', 'store', 'supplier']) AS names (dimension)
LEFT JOIN matches USING (dimension)
GROUP BY dimension
