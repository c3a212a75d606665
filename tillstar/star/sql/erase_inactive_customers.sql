WITH dated AS (SELECT * FROM dwh_fact JOIN dwh_date USING (date_key)),
recent AS (SELECT * FROM dated WHERE sale_date >= (SELECT max(sale_date) - 730 FROM dated)),
active AS (
    SELECT customer_key FROM recent
    UNION
    SELECT customer_key FROM dwh_fact SEMI JOIN recent USING (sale_customer_id)
),
verdicts AS (
    SELECT customer_key, EXISTS (FROM dated) AND customer_key NOT IN (FROM active) AS erased
    FROM (SELECT customer_key FROM dwh_customer UNION SELECT customer_key FROM dwh_fact)
),
bought AS (
    SELECT customer_key, count(*) AS facts, count(sale_customer_id) AS identified
    FROM dwh_fact GROUP BY ALL
)
SELECT
    verdicts.*,
    kept.* EXCLUDE (customer_key),
    coalesce(facts, 0) AS order_count,
    if(erased, 0, coalesce(identified, 0)) AS identified_orders
FROM verdicts
LEFT JOIN bought USING (customer_key)
LEFT JOIN dwh_customer AS kept ON kept.customer_key = verdicts.customer_key AND NOT erased
