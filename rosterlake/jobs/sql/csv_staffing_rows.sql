-- uses: landed_staffing
SELECT * EXCLUDE (record_id, source_file_name, ingestion_timestamp, ingestion_date)
FROM landed_staffing
