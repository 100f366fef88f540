-- uses: landed_staffing
SELECT * EXCLUDE (source_file_name, ingestion_timestamp, ingestion_date) FROM landed_staffing
