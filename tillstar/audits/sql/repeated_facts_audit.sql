SELECT
    first_fact_key, store_key, date_key, surplus_copies,
    round(try_cast(sale_total_price AS DECIMAL(18, 6)) * surplus_copies, 2)::DOUBLE
        AS surplus_revenue
FROM (
    SELECT
        * EXCLUDE (fact_sale_key, raw_sale_key, loaded_at),
        min(fact_sale_key) AS first_fact_key,
        count(*) - 1 AS surplus_copies
    FROM dwh_fact
    GROUP BY ALL
)
WHERE surplus_copies > 0
