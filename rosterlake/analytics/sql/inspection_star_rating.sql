-- uses: silver_citations, silver_provider
WITH findings AS (
    SELECT ccn, survey_date, max(points) AS points,
           min(inspection_cycle) FILTER (inspection_cycle BETWEEN 1 AND 3) AS own_cycle
    FROM silver_citations
    LEFT JOIN (
        VALUES ('D', 4), ('E', 8), ('F', 16), ('G', 20), ('H', 35), ('I', 45),
               ('J', 50), ('K', 100), ('L', 150)
    ) severities (code, points) ON code = upper(scope_severity_code)
    GROUP BY ccn, survey_date, deficiency_tag_number,
             if(deficiency_tag_number IS NULL, deficiency_description, NULL)
),
weighted AS (
    SELECT ccn, 1 AS finding,
           max(survey_date) OVER (PARTITION BY ccn) - survey_date AS age,
           coalesce(min(own_cycle) OVER (PARTITION BY ccn, survey_date),
                    CASE WHEN age < 365 THEN 1 WHEN age < 730 THEN 2 ELSE 3 END) AS survey_cycle,
           points * (4 - survey_cycle) AS sixths
    FROM findings
),
scored AS (
    SELECT ccn, upper(state) AS state, count(finding) AS citation_count,
           coalesce(sum(sixths), 0) / 6 AS inspection_score
    FROM silver_provider LEFT JOIN weighted USING (ccn)
    WHERE state <> ''
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY state ORDER BY inspection_score) AS state_rank,
           (state_rank - 1) / count(*) OVER (PARTITION BY state) AS better
    FROM scored
)
SELECT * EXCLUDE better,
       CASE WHEN better < 3 / 30 THEN 5 WHEN better < 10 / 30 THEN 4
            WHEN better < 17 / 30 THEN 3 WHEN better < 24 / 30 THEN 2 ELSE 1 END AS stars
FROM ranked
