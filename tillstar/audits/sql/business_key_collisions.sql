WITH lists AS (
    SELECT
        record_id,
        to_json(struct_pack(*COLUMNS('^customer_'))) AS customer,
        to_json(struct_pack(*COLUMNS('^seller_'))) AS seller,
        to_json(struct_pack(*COLUMNS('^(product|pet)_'))) AS product,
        to_json(struct_pack(*COLUMNS('^store_'))) AS store,
        to_json(struct_pack(*COLUMNS('^supplier_'))) AS supplier,
        [customer_bk, seller_bk, product_bk, store_bk, supplier_bk] AS hashes
    FROM hashed_records
),
uses AS (
    SELECT
        record_id,
        unnest(['customer', 'seller', 'product', 'store', 'supplier']) AS entity,
        unnest([customer, seller, product, store, supplier]) AS variant,
        unnest(hashes) AS business_key
    FROM lists
)
SELECT
    entity,
    business_key,
    count(DISTINCT variant) AS variant_count,
    count(*) AS record_count,
    min(record_id) AS first_record_id
FROM uses
GROUP BY ALL
HAVING variant_count > 1
