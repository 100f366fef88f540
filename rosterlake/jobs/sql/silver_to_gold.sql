-- uses: gold_fact_monthly, gold_dim_provider
SELECT 'fact_gold_monthly_staffing' AS table_name, state, count(*) AS row_count,
       count(DISTINCT ccn) AS facility_count, sum(total_nurse_hours) AS total_nurse_hours
FROM gold_fact_monthly
GROUP BY state
UNION ALL
SELECT 'dim_gold_provider', state, count(*), count(DISTINCT ccn), NULL
FROM gold_dim_provider
GROUP BY state
