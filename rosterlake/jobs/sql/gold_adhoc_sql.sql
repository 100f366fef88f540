-- uses: dash_main, facility_scorecard
SELECT ownership_type, count(*) AS facility_count, sum(months)::BIGINT AS low_months,
       sum(serious_count)::BIGINT AS serious_citations
FROM (
    SELECT ccn, count(*) AS months
    FROM dash_main
    WHERE avg_daily_census > 0 AND monthly_hprd < 3
    GROUP BY ccn
) JOIN facility_scorecard USING (ccn)
GROUP BY ownership_type
