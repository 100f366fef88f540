-- Staffing rows of both deliveries, with their parsed values and the first rule they fail.
WITH delivered AS (
    SELECT *, false AS is_amendment FROM staffing_raw
    UNION ALL BY NAME
    SELECT *, true AS is_amendment FROM staffing_amendments
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(workdate, '\d{8}') AND workdate NOT LIKE '0000%'
                THEN try_strptime(workdate, '%Y%m%d')::DATE END AS parsed_date,
           CASE WHEN regexp_full_match(
                    COLUMNS('^(mdscensus|hrs_.*)$'),
                    '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                THEN TRY_CAST(COLUMNS('^(mdscensus|hrs_.*)$') AS DECIMAL(24, 8)) END AS "parsed_\1"
    FROM delivered
)
SELECT *,
       CASE WHEN coalesce(trim(provnum, ' '), '') = '' THEN 'MISSING_PROVIDER_NUM'
            WHEN parsed_date IS NULL THEN 'INVALID_WORK_DATE'
            WHEN coalesce(parsed_mdscensus, -1) < 0 THEN 'INVALID_CENSUS_VALUE'
       END AS quarantine_reason
FROM parsed
