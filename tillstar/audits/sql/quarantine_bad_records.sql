SELECT
    record_id,
    field_name,
    raw_value,
    (count(*) OVER (PARTITION BY record_id))::INTEGER AS failed_fields
FROM field_values
WHERE failed
