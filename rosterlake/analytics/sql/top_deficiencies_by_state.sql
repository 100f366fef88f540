-- uses: silver_citations, silver_provider
SELECT state,
       (row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, deficiency_tag_number))::INT
           AS tag_rank,
       deficiency_tag_number, count(*) AS citation_count, count(DISTINCT ccn) AS facility_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY state) AS share_pct
FROM silver_citations JOIN silver_provider USING (ccn)
WHERE deficiency_tag_number IS NOT NULL
GROUP BY state, deficiency_tag_number
QUALIFY tag_rank <= 5
