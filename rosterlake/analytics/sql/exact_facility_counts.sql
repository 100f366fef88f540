-- The true counts that approx_facility_counts estimates.
-- uses: typed_rows
SELECT 2 - grouping(state) - grouping(year_month) AS grouping_level, state, year_month,
       count(*) AS row_count, count(DISTINCT ccn) AS facilities,
       count(DISTINCT (ccn, workdate)) AS facility_days
FROM typed_rows
WHERE quarantine_reason IS NULL AND NOT is_amendment
GROUP BY ROLLUP (state, year_month)
