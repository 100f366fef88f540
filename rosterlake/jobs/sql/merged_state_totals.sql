-- uses: amended_days
SELECT state, count(*) AS row_count, count(DISTINCT ccn) AS facility_count,
       sum(total_nurse_hours)::DOUBLE AS total_nurse_hours
FROM amended_days
GROUP BY state
