WITH former AS (FROM {gold_fact_monthly}),
remaining AS (
    WITH staffing_raw AS (
        FROM main.staffing_raw
        WHERE ingestion_timestamp::DATE NOT BETWEEN '2024-04-29' AND '2024-05-12'
    )
    FROM {gold_fact_monthly}
),
judged AS (
    SELECT *, 'UNCHANGED' AS change_type FROM (FROM remaining INTERSECT FROM former)
    UNION ALL
    SELECT r.*, if(f.ccn IS NULL, 'ADDED', 'CHANGED')
    FROM (FROM remaining EXCEPT FROM former) r
    LEFT JOIN former f
      ON r.ccn = f.ccn AND r.year_month = f.year_month AND r.state IS NOT DISTINCT FROM f.state
)
FROM judged
UNION ALL BY NAME
SELECT *, 'REMOVED' AS change_type
FROM (SELECT ccn, state, year_month FROM former EXCEPT SELECT ccn, state, year_month FROM remaining)
