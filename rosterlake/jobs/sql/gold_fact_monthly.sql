-- uses: facility_months
SELECT ccn, state, year_month, COLUMNS('^(avg|total|monthly|contractor)_')::DOUBLE
FROM facility_months
WHERE NOT amended
