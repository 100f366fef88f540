WITH bronze AS (
    SELECT 'staffing_raw' AS table_name, * FROM staffing_raw UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE ingestion_timestamp)))
    UNION ALL
    SELECT 'providers_raw', * FROM providers_raw UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE ingestion_timestamp)))
    UNION ALL
    SELECT 'citations_raw', * FROM citations_raw UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE ingestion_timestamp)))
)
SELECT table_name, column_name, count(*) AS row_count,
       count(*) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(*) FILTER (contains(value, '"')) AS quoted_count,
       count(*) FILTER (
           regexp_full_match(value, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
           AND isfinite(TRY_CAST(value AS DOUBLE))
       ) AS number_count,
       count(DISTINCT value) AS distinct_count,
       max(length(value))::INT AS max_length
FROM bronze
WHERE column_name NOT IN ('source_file_name', 'ingestion_date')
GROUP BY table_name, column_name
