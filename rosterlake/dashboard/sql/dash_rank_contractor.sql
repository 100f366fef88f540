-- uses: served_months
SELECT provider_name, state, ownership_type,
       avg(contractor_hour_pct) AS contractor_hour_pct, avg(monthly_hprd) AS monthly_hprd
FROM served_months
WHERE provider_name IS NOT NULL AND state IS NOT NULL AND ownership_type IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY 4 DESC, 1, 2, 3
LIMIT 10
