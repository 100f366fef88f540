-- uses: facility_days, silver_citations
SELECT s.ccn, survey_date, citation_count, serious_count, count(workdate) AS reported_days,
       if(sum(mdscensus) > 0, sum(total_nurse_hours) / sum(mdscensus), NULL) AS hprd,
       if(sum(total_nurse_hours) > 0, 100 * sum(total_contract_hours) / sum(total_nurse_hours),
          NULL) AS contractor_hour_pct
FROM (
    SELECT ccn, survey_date, count(*) AS citation_count,
           count(*) FILTER (regexp_full_match(scope_severity_code, '[G-Lg-l]')) AS serious_count
    FROM silver_citations
    WHERE survey_date IS NOT NULL
    GROUP BY ccn, survey_date
) s
LEFT JOIN facility_days d ON d.ccn = s.ccn AND workdate BETWEEN survey_date - 30 AND survey_date - 1
GROUP BY 1, 2, 3, 4
