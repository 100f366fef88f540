-- uses: facility_days
SELECT ccn, workdate, reported_days,
       if(residents > 0, hours / residents, 0) AS rolling_hprd,
       if(hours > 0, 100 * contract / hours, 0) AS rolling_contractor_pct
FROM (
    SELECT ccn, workdate, count(*) OVER period AS reported_days,
           sum(mdscensus) OVER period AS residents, sum(total_nurse_hours) OVER period AS hours,
           sum(total_contract_hours) OVER period AS contract
    FROM facility_days
    WINDOW period AS (PARTITION BY ccn ORDER BY workdate RANGE INTERVAL 27 DAYS PRECEDING)
)
