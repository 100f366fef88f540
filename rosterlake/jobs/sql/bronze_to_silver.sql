-- uses: silver_staffing, quarantine_rows, silver_provider, silver_citations
SELECT table_name, partition_value, count(*) AS row_count
FROM (
    SELECT 'silver_daily_nurse_staffing' AS table_name, state AS partition_value
    FROM silver_staffing
    UNION ALL SELECT 'daily_nurse_staffing_bad_records', quarantine_reason FROM quarantine_rows
    UNION ALL SELECT 'silver_dim_provider', NULL FROM silver_provider
    UNION ALL SELECT 'silver_health_citations', NULL FROM silver_citations
)
GROUP BY ALL
