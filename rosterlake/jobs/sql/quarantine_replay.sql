-- uses: typed_rows, facility_days
WITH repaired AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(delivered_date, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d{8}\.0')
             THEN try_strptime(delivered_date, ['%Y-%m-%d', '%m/%d/%Y', '%Y%m%d.0'])::DATE
        END AS workdate)
    FROM typed_rows
    WHERE quarantine_reason = 'INVALID_WORK_DATE' AND NOT is_amendment
)
SELECT ccn, workdate, state, COLUMNS('^(mdscensus|total_|nurse_)')::DOUBLE
FROM repaired ANTI JOIN facility_days USING (ccn, workdate)
WHERE year(workdate) > 0 AND mdscensus >= 0
QUALIFY row_number() OVER (
    PARTITION BY ccn, workdate
    ORDER BY ingestion_timestamp DESC, state DESC NULLS LAST, figures DESC) = 1
