SELECT
    fact_sale_key,
    store_key,
    sale_quantity,
    sale_total_price,
    count(*) OVER store / ceil(count(*) OVER store / 100) AS weight
FROM dwh_fact
WINDOW store AS (PARTITION BY store_key)
QUALIFY
    row_number() OVER (store ORDER BY sha256(fact_sale_key::VARCHAR))
        <= ceil(count(*) OVER store / 100)
