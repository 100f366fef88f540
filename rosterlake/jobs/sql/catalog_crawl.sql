-- uses: bronze_to_silver
SELECT table_name,
       if(table_name LIKE 'silver%', 'silver', 'quarantine') AS layer,
       CASE table_name WHEN 'silver_daily_nurse_staffing' THEN 'state'
                       WHEN 'daily_nurse_staffing_bad_records' THEN 'quarantine_reason'
       END AS partition_column,
       if(partition_column IS NULL, 0, count(*)) AS partition_count,
       sum(row_count)::BIGINT AS row_count
FROM bronze_to_silver
GROUP BY table_name
