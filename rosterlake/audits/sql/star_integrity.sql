-- uses: facility_days, silver_provider, silver_citations
SELECT ccn, if(bool_or(kind = 'provider'), 'NO_STAFFING', 'NO_PROVIDER') AS problem,
       count(*) FILTER (kind = 'day') AS staffing_days,
       count(*) FILTER (kind = 'citation') AS citation_count,
       sum(hours)::DOUBLE AS total_nurse_hours
FROM (
    SELECT ccn, 'day' AS kind, total_nurse_hours AS hours FROM facility_days
    UNION ALL SELECT ccn, 'provider', 0 FROM silver_provider
    UNION ALL SELECT ccn, 'citation', 0 FROM silver_citations
)
GROUP BY ccn
HAVING problem = 'NO_PROVIDER' OR staffing_days = 0
