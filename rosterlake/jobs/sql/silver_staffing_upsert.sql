-- uses: facility_days, amended_days
SELECT ccn, workdate, state, COLUMNS('^(mdscensus|hrs_|total_|nurse_)')::DOUBLE,
       CASE WHEN old_figures IS NULL THEN 'INSERTED'
            WHEN old_figures = figures AND old_state IS NOT DISTINCT FROM state THEN 'UNCHANGED'
            ELSE 'UPDATED' END AS change_type
FROM amended_days
LEFT JOIN (SELECT ccn, workdate, state AS old_state, figures AS old_figures FROM facility_days)
USING (ccn, workdate)
