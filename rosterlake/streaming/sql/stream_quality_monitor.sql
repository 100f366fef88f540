-- uses: typed_rows
SELECT load_date, count(*) AS row_count,
       count(*) FILTER (quarantine_reason = 'MISSING_PROVIDER_NUM') AS missing_provider_rows,
       count(*) FILTER (quarantine_reason = 'INVALID_WORK_DATE') AS invalid_date_rows,
       count(*) FILTER (quarantine_reason = 'INVALID_CENSUS_VALUE') AS invalid_census_rows,
       100 * count(quarantine_reason) / count(*) AS rejected_pct,
       avg(load_date - workdate) FILTER (quarantine_reason IS NULL) AS avg_delay_days,
       (max(load_date - workdate) FILTER (quarantine_reason IS NULL))::INT AS max_delay_days
FROM (SELECT *, ingestion_timestamp::DATE AS load_date FROM typed_rows WHERE NOT is_amendment)
GROUP BY load_date
