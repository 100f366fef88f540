-- uses: served_months
SELECT ccn, provider_name, state, year_month, avg_daily_census::DOUBLE AS avg_daily_census,
       certified_beds,
       ((avg_daily_census * 20000)::BIGINT + certified_beds) // (2::BIGINT * certified_beds) / 100
           AS occupancy_rate_pct,
       monthly_hprd::DOUBLE AS monthly_hprd, contractor_hour_pct::DOUBLE AS contractor_hour_pct
FROM served_months
WHERE certified_beds > 0
ORDER BY occupancy_rate_pct DESC
