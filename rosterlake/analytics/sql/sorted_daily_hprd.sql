-- The values whose quantiles approx_hprd_quantiles estimates.
-- uses: facility_days
SELECT state, year_month, list_sort(list(nurse_hours_per_resident_day)) AS daily_hprd
FROM facility_days
WHERE mdscensus > 0
GROUP BY state, year_month
