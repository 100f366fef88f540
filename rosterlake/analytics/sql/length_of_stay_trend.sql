-- uses: census_steps
WITH months AS (
    SELECT (1 - grouping(state))::INT AS grouping_level, state, year_month,
           count(DISTINCT ccn) AS facility_count, sum(mdscensus)::DOUBLE AS resident_days,
           sum(if(step > 0, step, 0))::DOUBLE AS admissions,
           sum(if(step < 0, -step, 0))::DOUBLE AS discharges,
           2 * sum(mdscensus) / nullif(sum(abs(step)), 0) AS avg_stay_days
    FROM census_steps
    WHERE mdscensus > 0 AND previous_census > 0
    GROUP BY GROUPING SETS ((year_month), (year_month, state))
)
SELECT m.*, m.avg_stay_days - earlier.avg_stay_days AS stay_change_days
FROM months m
LEFT JOIN months earlier
  ON earlier.grouping_level = m.grouping_level AND earlier.state IS NOT DISTINCT FROM m.state
 AND earlier.year_month = strftime((m.year_month || '-01')::DATE - 1, '%Y-%m')
