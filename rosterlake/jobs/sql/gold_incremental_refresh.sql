-- uses: typed_rows, facility_months
SELECT ccn, state, year_month, COLUMNS('^(avg|total|monthly|contractor)_')::DOUBLE,
       EXISTS (
           SELECT 1 FROM typed_rows r
           WHERE is_amendment AND quarantine_reason IS NULL
             AND r.ccn = m.ccn AND r.year_month = m.year_month
       ) AS refreshed
FROM facility_months m
WHERE amended
