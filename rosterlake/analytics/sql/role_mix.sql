-- uses: facility_days
SELECT state, year_month, nurse_role, sum(worked)::DOUBLE AS role_hours,
       sum(employed)::DOUBLE AS employee_hours, sum(contracted)::DOUBLE AS contract_hours,
       if(sum(total_nurse_hours) > 0, 100 * sum(worked) / sum(total_nurse_hours), 0)
           AS role_share_pct,
       if(sum(worked) > 0, 100 * sum(contracted) / sum(worked), 0) AS contractor_hour_pct,
       if(sum(mdscensus) > 0, sum(worked) / sum(mdscensus), 0) AS role_hprd
FROM (
    SELECT *, 'RN' AS nurse_role, hrs_rn AS worked, hrs_rn_emp AS employed, hrs_rn_ctr AS contracted
    FROM facility_days
    UNION ALL SELECT *, 'LPN', hrs_lpn, hrs_lpn_emp, hrs_lpn_ctr FROM facility_days
    UNION ALL SELECT *, 'CNA', hrs_cna, hrs_cna_emp, hrs_cna_ctr FROM facility_days
)
GROUP BY state, year_month, nurse_role
