-- Rows whose date is only in another format join the amendments, if no valid row has their day.
WITH checked AS (FROM {checked_rows}),
dated AS (
    SELECT *, lpad(trim(provnum, ' '), 6, '0') AS ccn,
           CASE WHEN regexp_full_match(workdate, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d{8}\.0')
                THEN try_strptime(workdate, ['%Y-%m-%d', '%m/%d/%Y', '%Y%m%d.0'])::DATE
           END AS repaired_date
    FROM checked
),
staffing_amendments AS (
    FROM main.staffing_amendments
    UNION ALL BY NAME
    SELECT provnum, state, strftime(repaired_date, '%Y%m%d') AS workdate, ingestion_timestamp,
           COLUMNS('^(mdscensus|hrs_.*)$')
    FROM dated d
    WHERE quarantine_reason = 'INVALID_WORK_DATE' AND NOT EXISTS (
        FROM dated v
        WHERE v.quarantine_reason IS NULL AND v.ccn = d.ccn AND v.parsed_date = d.repaired_date)
)
SELECT *, total_nurse_hours AS hours_before_rebuild FROM {stream_gold_monthly}
