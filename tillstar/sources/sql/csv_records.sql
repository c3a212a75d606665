-- Every record of every CSV file as a list of values. The header has number 0.
WITH files AS (
    SELECT file_path, regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n]|\r[^\n"])+') AS records
    FROM landing_files
    WHERE file_path ILIKE '%.csv'
),
records AS (
    SELECT file_path, unnest(records) AS record, unnest(range(len(records))) AS record_number
    FROM files
)
SELECT
    file_path,
    record_number,
    [
        if(value LIKE '"%"', replace(value[2:-2], '""', '"'), value)
        FOR value IN regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,"]*),', 1)
    ] AS cells
FROM records
