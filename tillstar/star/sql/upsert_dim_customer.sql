WITH stored AS (
    SELECT COLUMNS('^customer_'), false AS is_new
    FROM hashed_rows
    WHERE customer_key IS NOT NULL
)
SELECT
    (SELECT coalesce(max(customer_key), 0) FROM stored)
        + row_number() OVER (ORDER BY customer_bk) AS customer_key,
    * EXCLUDE (customer_key),
    true AS is_new
FROM build_dim_customer ANTI JOIN stored USING (customer_bk)
UNION ALL BY NAME
FROM stored
