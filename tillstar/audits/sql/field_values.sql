-- One row per record and field that is not null: as received, cleaned, and whether it failed.
WITH received AS (
    UNPIVOT sale_records ON COLUMNS(* EXCLUDE (record_id, received_at))
    INTO NAME field_name VALUE raw_value
),
converted AS (
    UNPIVOT typed_records ON COLUMNS(* EXCLUDE (record_id, received_at))::VARCHAR
    INTO NAME field_name VALUE typed_value
)
SELECT
    record_id,
    field_name,
    raw_value,
    nullif(trim(raw_value, ' '), '') AS cleaned,
    cleaned IS NOT NULL AND typed_value IS NULL AS failed
FROM received LEFT JOIN converted USING (record_id, field_name)
