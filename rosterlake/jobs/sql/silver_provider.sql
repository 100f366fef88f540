-- uses: register_rows
SELECT * EXCLUDE (ingestion_timestamp, place) FROM register_rows WHERE place = 1
