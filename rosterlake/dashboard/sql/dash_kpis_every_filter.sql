-- uses: served_months
SELECT filter_level,
       if(by_state, state, NULL) AS state,
       if(by_name, provider_name, NULL) AS provider_name,
       count(*) AS row_count,
       sum(total_nurse_hours)::DOUBLE AS total_nurse_hours,
       avg(avg_daily_census) AS avg_census,
       avg(monthly_hprd) AS avg_hprd,
       avg(contractor_hour_pct) AS avg_contractor_pct
FROM served_months
JOIN (
    VALUES ('all', false, false), ('state', true, false),
           ('facility', false, true), ('state_facility', true, true)
) levels (filter_level, by_state, by_name)
  ON (state IS NOT NULL OR NOT by_state) AND (provider_name IS NOT NULL OR NOT by_name)
GROUP BY 1, 2, 3
