-- uses: served_months, facility_days, silver_provider
SELECT sum(mdscensus)::DOUBLE AS resident_days,
       (SELECT avg(monthly_hprd) FROM served_months) AS avg_hprd,
       if(sum(mdscensus) > 0, sum(total_nurse_hours) / sum(mdscensus), 0) AS weighted_hprd,
       (SELECT avg(contractor_hour_pct) FROM served_months) AS avg_contractor_pct,
       (SELECT if(sum(total_nurse_hours) > 0,
                  100 * sum(total_contract_hours) / sum(total_nurse_hours), 0)
        FROM served_months) AS weighted_contractor_pct
FROM facility_days SEMI JOIN silver_provider USING (ccn)
HAVING count(*) > 0
