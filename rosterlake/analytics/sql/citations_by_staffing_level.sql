-- uses: facility_scorecard
SELECT floor(2 * round(hprd, 12)) / 2 AS hprd_band, count(*) AS facility_count,
       sum(citation_count)::BIGINT AS citation_count, sum(serious_count)::BIGINT AS serious_count,
       avg(citation_count) AS citations_per_facility,
       avg(if(serious_count > 0, 100, 0)) AS serious_facility_pct
FROM facility_scorecard
WHERE hprd IS NOT NULL
GROUP BY 1
