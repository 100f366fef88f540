-- uses: facility_months, provider_history
SELECT m.ccn, state, year_month, ownership_type, certified_beds,
       avg_daily_census::DOUBLE AS avg_daily_census,
       CASE WHEN certified_beds > 0 THEN
       ((avg_daily_census * 20000)::BIGINT + certified_beds) // (2::BIGINT * certified_beds) / 100
       END AS occupancy_rate_pct
FROM facility_months m
LEFT JOIN provider_history h
  ON h.ccn = m.ccn AND valid_from <= (year_month || '-01')::DATE
 AND (valid_to IS NULL OR valid_to > (year_month || '-01')::DATE)
WHERE NOT amended
