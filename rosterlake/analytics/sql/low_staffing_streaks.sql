-- uses: facility_days
WITH low AS (
    SELECT *,
           workdate - 1 IS DISTINCT FROM lag(workdate) OVER (PARTITION BY ccn ORDER BY workdate)
               AS is_first
    FROM facility_days
    WHERE mdscensus > 0 AND total_nurse_hours < 3 * mdscensus
)
SELECT ccn, start_date, max(workdate) AS end_date, count(*)::INT AS streak_days,
       (3 * sum(mdscensus) - sum(total_nurse_hours))::DOUBLE AS shortfall_hours,
       sum(total_nurse_hours) / sum(mdscensus) AS streak_hprd
FROM (
    SELECT *, max(workdate) FILTER (is_first) OVER (PARTITION BY ccn ORDER BY workdate) start_date
    FROM low
)
GROUP BY ccn, start_date
HAVING count(*) >= 3
