-- uses: gold_fact_monthly
WITH months AS (
    SELECT ccn, state, (year_month || '-01')::DATE AS month,
           CASE WHEN contractor_hour_pct <= 0 THEN 'NONE'
                WHEN contractor_hour_pct < 10 THEN 'LIGHT' ELSE 'HEAVY' END AS reliance
    FROM gold_fact_monthly
    WHERE total_nurse_hours > 0
)
SELECT a.reliance, b.reliance AS next_reliance, count(*) AS month_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY a.reliance) AS share_pct
FROM months a
JOIN months b
  ON a.ccn = b.ccn AND a.state IS NOT DISTINCT FROM b.state AND b.month = a.month + INTERVAL 1 MONTH
GROUP BY 1, 2
