-- uses: silver_citations
SELECT strftime(survey_date, '%Y') || 'Q' || quarter(survey_date) AS year_quarter,
       deficiency_category, count(*) AS citation_count, count(DISTINCT ccn) AS facility_count,
       count(*) FILTER (regexp_full_match(scope_severity_code, '[G-Lg-l]')) AS serious_count,
       count(*) FILTER (upper(is_standard_deficiency) = 'Y') AS standard_count,
       count(*) FILTER (upper(is_complaint_deficiency) = 'Y') AS complaint_count
FROM silver_citations
GROUP BY 1, 2
