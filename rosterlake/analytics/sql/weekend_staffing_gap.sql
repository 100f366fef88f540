-- uses: facility_days
SELECT *, if(weekday_hprd > 0, weekend_hprd / weekday_hprd, NULL) AS weekend_ratio
FROM (
    SELECT ccn, year_quarter,
           count(*) FILTER (NOT weekend) AS weekday_days, count(*) FILTER (weekend) AS weekend_days,
           sum(total_nurse_hours) FILTER (NOT weekend)
               / nullif(sum(mdscensus) FILTER (NOT weekend), 0) AS weekday_hprd,
           sum(total_nurse_hours) FILTER (weekend)
               / nullif(sum(mdscensus) FILTER (weekend), 0) AS weekend_hprd
    FROM (SELECT *, dayname(workdate) IN ('Saturday', 'Sunday') AS weekend FROM facility_days)
    GROUP BY ccn, year_quarter
)
