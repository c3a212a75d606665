WITH uses AS (
    SELECT
        record_id,
        unnest(['customer', 'seller', 'product', 'store', 'supplier']) AS entity,
        unnest([customer_bk, seller_bk, product_bk, store_bk, supplier_bk]) AS hash,
        unnest([customer_key, seller_key, product_key, store_key, supplier_key]) AS stored_key
    FROM (FROM hashed_rows UNION ALL BY NAME FROM dwh_fact)
),
members AS (
    SELECT
        entity,
        hash,
        min(stored_key) AS lowest_key,
        coalesce(max(max(stored_key)) OVER (PARTITION BY entity), 0) AS last_used_key
    FROM uses
    WHERE record_id IS NOT NULL OR stored_key IS NOT NULL
    GROUP BY entity, hash
),
keyed AS (
    SELECT
        entity,
        hash,
        coalesce(
            lowest_key,
            last_used_key + row_number() OVER (PARTITION BY entity, lowest_key ORDER BY hash)
        ) AS member_key
    FROM members
)
SELECT
    (SELECT coalesce(max(fact_sale_key), 0) FROM dwh_fact)
        + row_number() OVER (ORDER BY record_id) AS fact_sale_key,
    record_id,
    max(member_key) FILTER (entity = 'customer') AS customer_key,
    max(member_key) FILTER (entity = 'seller') AS seller_key,
    max(member_key) FILTER (entity = 'product') AS product_key,
    max(member_key) FILTER (entity = 'store') AS store_key,
    max(member_key) FILTER (entity = 'supplier') AS supplier_key,
    strftime(sale_date, '%Y%m%d')::BIGINT AS date_key,
    sale_quantity,
    sale_total_price
FROM typed_records JOIN uses USING (record_id) JOIN keyed USING (entity, hash)
GROUP BY record_id, sale_date, sale_quantity, sale_total_price
