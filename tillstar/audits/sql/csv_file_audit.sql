WITH files AS (
    SELECT
        file_path,
        coalesce(names, []) AS names,
        (SELECT list(field_name) FROM field_names) AS fields,
        if(content = '', NULL, min(file_path) OVER (PARTITION BY content)) AS first_twin
    FROM landing_files LEFT JOIN csv_headers USING (file_path)
    WHERE file_path ILIKE '%.csv'
)
SELECT
    file_path,
    count(*) FILTER (record_number > 0) AS record_count,
    (len(fields) - len(list_intersect(fields, names)))::INTEGER AS missing_fields,
    (len(names) - len(list_intersect(fields, names)))::INTEGER AS extra_fields,
    count(*) FILTER (len(cells) < len(names)) AS short_records,
    count(*) FILTER (len(cells) > len(names)) AS long_records,
    nullif(first_twin, file_path) AS copy_of
FROM files LEFT JOIN csv_records USING (file_path)
GROUP BY ALL
