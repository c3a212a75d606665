SELECT
    field_name,
    (SELECT count(*) FROM sale_records) - count(cleaned) AS null_count,
    count(*) FILTER (cleaned <> raw_value) AS padded_count,
    count(*) FILTER (failed) AS failed_count,
    count(DISTINCT cleaned) AS distinct_count,
    max(length(cleaned))::INTEGER AS max_length
FROM field_names LEFT JOIN field_values USING (field_name)
GROUP BY field_name
