-- uses: gold_fact_monthly
SELECT m.ccn, m.state, m.year_month, m.monthly_hprd,
       round(m.avg_daily_census - earlier.avg_daily_census, 2) AS census_change,
       round(m.monthly_hprd - earlier.monthly_hprd, 2) AS hprd_change,
       round(m.contractor_hour_pct - earlier.contractor_hour_pct, 2) AS contractor_pct_change
FROM gold_fact_monthly m
LEFT JOIN gold_fact_monthly earlier
  ON earlier.ccn = m.ccn AND earlier.state IS NOT DISTINCT FROM m.state
 AND earlier.year_month = strftime((m.year_month || '-01')::DATE - 1, '%Y-%m')
