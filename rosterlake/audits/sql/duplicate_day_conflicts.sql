-- uses: typed_rows, silver_staffing
SELECT versions.*, total_nurse_hours AS kept_nurse_hours
FROM (
    SELECT ccn, workdate, count(*) AS row_count, count(DISTINCT (state, figures)) AS version_count,
           min(total_nurse_hours)::DOUBLE AS min_nurse_hours,
           max(total_nurse_hours)::DOUBLE AS max_nurse_hours
    FROM typed_rows
    WHERE quarantine_reason IS NULL AND NOT is_amendment
    GROUP BY ccn, workdate
) versions
JOIN silver_staffing USING (ccn, workdate)
WHERE version_count > 1
