-- uses: facility_days, silver_provider
SELECT (3 - grouping(year_quarter) - grouping(p.state) - grouping(ownership_type))::INT
           AS grouping_level,
       year_quarter, p.state, ownership_type, count(DISTINCT ccn) AS facility_count,
       sum(mdscensus)::DOUBLE AS resident_days, sum(total_nurse_hours)::DOUBLE AS total_nurse_hours,
       if(sum(mdscensus) > 0, sum(total_nurse_hours) / sum(mdscensus), 0) AS hprd,
       if(sum(total_nurse_hours) > 0, 100 * sum(total_contract_hours) / sum(total_nurse_hours), 0)
           AS contractor_hour_pct
FROM facility_days JOIN silver_provider p USING (ccn)
GROUP BY ROLLUP (year_quarter, p.state, ownership_type)
HAVING count(*) > 0
