-- uses: facility_scorecard
SELECT ownership_type, count(*) AS facility_count, avg(turnover) AS avg_turnover_pct,
       if(count(DISTINCT turnover) > 1 AND count(DISTINCT hprd) > 1, corr(turnover, hprd), NULL)
           AS hprd_correlation,
       if(count(DISTINCT turnover) > 1 AND count(DISTINCT share) > 1, corr(turnover, share), NULL)
           AS contractor_correlation
FROM (
    SELECT *, total_nursing_turnover_pct AS turnover, contractor_hour_pct AS share
    FROM facility_scorecard
)
WHERE turnover IS NOT NULL AND hprd IS NOT NULL AND share IS NOT NULL
GROUP BY ownership_type
