-- uses: served_months
SELECT ccn, provider_name, state, city, ownership_type, certified_beds, year_month,
       COLUMNS('^(avg|total|monthly|contractor)_')::DOUBLE
FROM served_months
ORDER BY year_month
