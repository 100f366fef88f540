-- What becomes of each staffing file in the inbox and its drafts. A source is a folder and a name.
WITH inbox AS (FROM {landed_staffing}),
drafts AS (
    WITH landing_files AS (
        SELECT * REPLACE ('inbox' AS folder) FROM main.landing_files WHERE folder = 'inbox/drafts'
    )
    FROM {landed_staffing}
),
staffing_raw AS (
    SELECT * REPLACE ('inbox ' || table_name AS source_file_name) FROM inbox
    UNION ALL SELECT * REPLACE ('inbox/drafts ' || table_name AS source_file_name) FROM drafts
),
judged AS (
    SELECT *,
           quarantine_reason IS NULL AND row_number() OVER (
               PARTITION BY quarantine_reason, ccn, workdate
               ORDER BY ingestion_timestamp DESC, state DESC NULLS LAST, figures DESC,
                        source_file_name DESC) = 1 AS wins
    FROM {typed_rows}
    WHERE NOT is_amendment
)
SELECT split_part(source_file_name, ' ', 1) AS folder,
       split_part(source_file_name, ' ', 2) AS table_name,
       count(*) AS bronze_rows,
       count(quarantine_reason) AS quarantined_rows,
       count(*) FILTER (quarantine_reason IS NULL AND NOT wins) AS superseded_rows,
       count(*) FILTER (wins) AS silver_rows,
       coalesce(sum(total_nurse_hours) FILTER (wins), 0)::DOUBLE AS silver_hours,
       count(DISTINCT (ccn, state, year_month)) FILTER (wins) AS gold_rows
FROM judged
GROUP BY 1, 2
