WITH uses AS (
    SELECT
        unnest(['customer', 'seller', 'product']) AS entity,
        unnest([sale_customer_id, sale_seller_id, sale_product_id]) AS source_id,
        unnest([customer_key, seller_key, product_key]) AS key
    FROM dwh_fact
)
SELECT
    entity,
    source_id,
    count(*) AS member_count,
    sum(facts)::BIGINT AS order_count,
    first(key ORDER BY facts DESC, key) AS main_key,
    max(facts) AS main_order_count
FROM (SELECT *, count(*) AS facts FROM uses WHERE source_id IS NOT NULL GROUP BY ALL)
GROUP BY ALL
HAVING member_count > 1
