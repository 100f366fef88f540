-- uses: silver_citations
SELECT ccn, deficiency_tag_number, len(dates) AS survey_count, cycle_count,
       dates[1] AS first_survey_date, dates[-1] AS last_survey_date,
       list_min([dates[i + 1] - dates[i] FOR i IN range(1, len(dates))])::INT AS shortest_gap_days
FROM (
    SELECT ccn, deficiency_tag_number, list_sort(list(DISTINCT survey_date)) AS dates,
           count(DISTINCT inspection_cycle) AS cycle_count
    FROM silver_citations
    WHERE survey_date IS NOT NULL AND deficiency_tag_number IS NOT NULL
    GROUP BY ccn, deficiency_tag_number
)
WHERE len(dates) > 1
