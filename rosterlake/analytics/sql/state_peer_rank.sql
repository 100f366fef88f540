-- uses: gold_fact_monthly
SELECT ccn, state, year_month, monthly_hprd,
       count(*) OVER peers AS peer_count,
       rank() OVER (peers ORDER BY monthly_hprd DESC) AS hprd_rank,
       100 * cume_dist() OVER (peers ORDER BY monthly_hprd) AS hprd_percentile,
       median(monthly_hprd) OVER peers AS state_median_hprd
FROM gold_fact_monthly
WHERE state IS NOT NULL AND avg_daily_census > 0
WINDOW peers AS (PARTITION BY state, year_month)
