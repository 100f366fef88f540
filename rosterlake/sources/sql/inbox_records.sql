-- The data records of the loaded files, with their fields and their headers in lower case.
-- uses: inbox_files
SELECT record_id, file_id, table_name,
       file_name AS source_file_name,
       modified_time AS ingestion_timestamp,
       modified_time::DATE::VARCHAR AS ingestion_date,
       list_transform(header, lambda name: lower(name)) AS names,
       list_transform(
           regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
       ) AS fields
FROM landing_records JOIN inbox_files USING (file_id)
WHERE status = 'LOADED' AND trim(record_text, ' ') <> ''
