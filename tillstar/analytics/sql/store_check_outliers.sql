WITH sorted AS (
    SELECT store_key, list_sort(list(sale_total_price)) AS amounts
    FROM dwh_fact
    WHERE sale_total_price IS NOT NULL
    GROUP BY store_key
),
fences AS (
    SELECT
        store_key,
        amounts[(len(amounts) + 3) // 4] AS q1,
        amounts[(3 * len(amounts) + 3) // 4] AS q3,
        4 * q1::DECIMAL(24, 6) - 3 * q3::DECIMAL(24, 6) AS low,
        4 * q3::DECIMAL(24, 6) - 3 * q1::DECIMAL(24, 6) AS high
    FROM sorted
)
SELECT fact_sale_key, store_key, sale_total_price, q1, q3, if(amount < low, 'low', 'high') AS side
FROM star_sales JOIN fences USING (store_key)
WHERE amount NOT BETWEEN low AND high
