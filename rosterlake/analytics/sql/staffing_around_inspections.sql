-- uses: facility_days, silver_citations
WITH inspections AS (
    SELECT DISTINCT ccn, survey_date FROM silver_citations WHERE upper(is_standard_deficiency) = 'Y'
),
days AS (
    SELECT d.*, survey_date, floor((workdate - survey_date) / 7)::INT AS week,
           mdscensus * (sum(total_nurse_hours) OVER one / sum(mdscensus) OVER one) AS usual
    FROM inspections i
    JOIN facility_days d ON d.ccn = i.ccn AND workdate BETWEEN survey_date - 28 AND survey_date + 34
    WHERE mdscensus > 0
    WINDOW one AS (PARTITION BY d.ccn, survey_date)
)
SELECT week, count(DISTINCT (ccn, survey_date)) AS survey_count,
       sum(total_nurse_hours) / sum(mdscensus) AS hprd,
       if(sum(total_nurse_hours) > 0, 100 * sum(total_contract_hours) / sum(total_nurse_hours), 0)
           AS contractor_hour_pct,
       if(sum(usual) > 0, sum(total_nurse_hours) / sum(usual), NULL) AS staffing_index
FROM days
GROUP BY week
