SELECT
    first(record_id ORDER BY received_at, record_id) AS record_id,
    min(received_at) AS received_at,
    count(*) AS copies,
    max(received_at) AS last_received_at
FROM (
    SELECT record_id, received_at, [*COLUMNS(* EXCLUDE (record_id, received_at))] AS fields
    FROM cleaned_records
)
GROUP BY fields
