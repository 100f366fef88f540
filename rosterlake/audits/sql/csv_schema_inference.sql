-- uses: inbox_files, inbox_records
WITH cells AS (
    SELECT table_name, place, coalesce(header[place], '') AS column_name, fields[place] AS value,
           regexp_full_match(fields[place], '[+-]?\d+') AS is_whole
    FROM (SELECT file_id, header, generate_subscripts(header, 1) AS place FROM inbox_files)
    JOIN inbox_records USING (file_id)
)
SELECT table_name, place::INT AS column_position, column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN count(TRY_CAST(value AS INT)) FILTER (is_whole) = count(value) THEN 'int'
            WHEN count(TRY_CAST(value AS BIGINT)) FILTER (is_whole) = count(value) THEN 'bigint'
            WHEN bool_and(
                regexp_full_match(value, ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN) *'))
            THEN 'double'
            WHEN count(TRY_CAST(value AS DATE)) FILTER (
                regexp_full_match(value, '\d{4}-\d\d-\d\d') AND value NOT LIKE '0000%'
            ) = count(value) THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(*) - count(value) AS null_count
FROM cells
GROUP BY table_name, place, column_name
