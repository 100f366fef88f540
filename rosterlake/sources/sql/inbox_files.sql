-- The selected landing files, with their table name, status and header fields.
WITH named AS (
    SELECT *,
           regexp_replace(regexp_replace(file_name, '[^A-Za-z0-9._-]', '_', 'g'), '(?i)\.csv$', '')
               AS table_name
    FROM landing_files
    WHERE folder = 'inbox' AND mime_type = 'text/csv' AND NOT trashed
)
SELECT file_id, file_name, table_name, modified_time,
       CASE WHEN count(*) OVER (PARTITION BY table_name) > 1 THEN 'NAME_COLLISION'
            WHEN coalesce(trim(header_line, ' '), '') = '' THEN 'NO_COLUMNS'
            WHEN file_id IN (SELECT file_id FROM landing_records WHERE trim(record_text, ' ') <> '')
            THEN 'LOADED' ELSE 'NO_ROWS' END AS status,
       list_transform(
           regexp_extract_all(',' || header_line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
       ) AS header
FROM named
