SELECT file_path, [if(name = 'id', 'source_row_id', name) FOR name IN cells] AS names
FROM csv_records
WHERE record_number = 0
