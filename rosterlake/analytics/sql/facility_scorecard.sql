-- uses: facility_days, silver_provider, silver_citations
SELECT ccn, provider_name, state, ownership_type, total_nursing_turnover_pct,
       coalesce(days, 0) AS reported_days, residents / days AS avg_census,
       if(residents > 0, hours / residents, NULL) AS hprd,
       if(hours > 0, 100 * rn_hours / hours, NULL) AS rn_share_pct,
       if(hours > 0, 100 * contract / hours, NULL) AS contractor_hour_pct,
       coalesce(citations, 0) AS citation_count, coalesce(serious, 0) AS serious_count,
       last_survey_date
FROM silver_provider
LEFT JOIN (
    SELECT ccn, count(*) AS days, sum(mdscensus) AS residents, sum(total_nurse_hours) AS hours,
           sum(hrs_rn) AS rn_hours, sum(total_contract_hours) AS contract
    FROM facility_days
    GROUP BY ccn
) USING (ccn)
LEFT JOIN (
    SELECT ccn, count(*) AS citations, max(survey_date) AS last_survey_date,
           count(*) FILTER (regexp_full_match(scope_severity_code, '[G-Lg-l]')) AS serious
    FROM silver_citations
    GROUP BY ccn
) USING (ccn)
