-- uses: served_months, facility_days, silver_provider
SELECT year_month, monthly_hprd, weighted_hprd
FROM (SELECT year_month, avg(monthly_hprd) AS monthly_hprd FROM served_months GROUP BY year_month)
JOIN (
    SELECT year_month,
           if(sum(mdscensus) > 0, sum(total_nurse_hours) / sum(mdscensus), 0) AS weighted_hprd
    FROM facility_days SEMI JOIN silver_provider USING (ccn)
    GROUP BY year_month
) USING (year_month)
ORDER BY year_month
