-- The monthly fact as decimals, once before and once after the amendments.
-- uses: facility_days, amended_days
WITH sums AS (
    SELECT amended, ccn, state, year_month,
           count(*)::HUGEINT * 100000000 AS days,
           sum(mdscensus * 100000000)::HUGEINT AS residents,
           sum(total_nurse_hours * 100000000)::HUGEINT AS hours,
           sum(total_contract_hours * 100000000)::HUGEINT AS contract,
           round(sum(total_nurse_hours), 2) AS total_nurse_hours,
           round(sum(hrs_rn), 2) AS total_rn_hours,
           round(sum(hrs_lpn), 2) AS total_lpn_hours,
           round(sum(hrs_cna), 2) AS total_cna_hours,
           round(sum(total_contract_hours), 2) AS total_contract_hours
    FROM (SELECT *, false AS amended FROM facility_days UNION ALL SELECT *, true FROM amended_days)
    GROUP BY amended, ccn, state, year_month
)
SELECT amended, ccn, state, year_month,
       ((200 * residents + days) // (2 * days))::BIGINT * 0.01 AS avg_daily_census,
       COLUMNS('^total_'),
       if(residents > 0,
          sign(hours) * ((200 * abs(hours) + residents) // (2 * residents)),
          0)::BIGINT * 0.01 AS monthly_hprd,
       if(hours > 0,
          sign(contract) * ((20000 * abs(contract) + hours) // (2 * hours)),
          0)::BIGINT * 0.01 AS contractor_hour_pct
FROM sums
