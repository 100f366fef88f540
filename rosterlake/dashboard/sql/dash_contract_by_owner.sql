-- uses: served_months
SELECT year_month, ownership_type, count(*) AS row_count,
       avg(contractor_hour_pct) AS avg_contractor_pct,
       if(sum(total_nurse_hours) > 0, 100 * sum(total_contract_hours) / sum(total_nurse_hours), 0)
           AS weighted_contractor_pct
FROM served_months
GROUP BY year_month, ownership_type
