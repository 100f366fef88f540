-- uses: inbox_files, inbox_records
SELECT file_id, table_name, status,
       if(status = 'LOADED', len(header), 0)::INT AS column_count,
       (SELECT count(*) FROM inbox_records r WHERE r.file_id = f.file_id) AS row_count,
       (SELECT count(*) FROM inbox_records) AS total_rows
FROM inbox_files f
