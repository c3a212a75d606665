SELECT column_name AS field_name
FROM (DESCRIBE SELECT * EXCLUDE (record_id, received_at) FROM sale_records)
