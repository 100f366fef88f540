-- uses: silver_staffing, quarantine_rows, silver_provider, silver_citations, gold_fact_monthly
SELECT *, row_count AS rerun_row_count
FROM (
    SELECT 'silver_daily_nurse_staffing' AS table_name, count(*) AS row_count FROM silver_staffing
    UNION ALL SELECT 'daily_nurse_staffing_bad_records', count(*) FROM quarantine_rows
    UNION ALL SELECT 'silver_dim_provider', count(*) FROM silver_provider
    UNION ALL SELECT 'silver_health_citations', count(*) FROM silver_citations
    UNION ALL SELECT 'fact_gold_monthly_staffing', count(*) FROM gold_fact_monthly
    UNION ALL SELECT 'dim_gold_provider', count(*) FROM silver_provider
)
