SELECT
    record_id,
    received_at,
    nullif(trim(COLUMNS(* EXCLUDE (record_id, received_at)), ' '), '') AS "\0"
FROM sale_records
