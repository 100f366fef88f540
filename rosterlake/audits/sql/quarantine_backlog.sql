-- uses: typed_rows
SELECT ccn, workdate,
       count(*) FILTER (is_held) AS rejected_rows,
       (min(ingestion_timestamp) FILTER (is_held))::DATE AS first_rejected_on,
       CASE WHEN bool_or(quarantine_reason IS NULL AND NOT is_amendment) THEN 'COVERED'
            WHEN bool_or(quarantine_reason IS NULL) THEN 'AMENDED' ELSE 'OPEN' END AS status
FROM (
    SELECT *, quarantine_reason = 'INVALID_CENSUS_VALUE' AND NOT is_amendment AS is_held
    FROM typed_rows
)
GROUP BY ccn, workdate
HAVING rejected_rows > 0
