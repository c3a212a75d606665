WITH days AS (
    SELECT sale_customer_id, sale_date AS valid_from, struct_pack(*COLUMNS('^customer_')) AS state
    FROM typed_records
    WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY sale_customer_id, sale_date)
),
changes AS (
    SELECT *
    FROM days
    QUALIFY
        state IS DISTINCT FROM lag(state) OVER (PARTITION BY sale_customer_id ORDER BY valid_from)
)
SELECT
    sale_customer_id,
    (row_number() OVER timeline)::INTEGER AS version,
    valid_from,
    lead(valid_from) OVER timeline AS valid_to,
    valid_to IS NULL AS is_current,
    state.*
FROM changes
WINDOW timeline AS (PARTITION BY sale_customer_id ORDER BY valid_from)
