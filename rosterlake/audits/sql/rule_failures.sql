-- For each staffing row, all the rules that it fails, the optional key-length rule included.
-- uses: checked_rows
SELECT list_filter([
           if(coalesce(trim(provnum, ' '), '') = '', 'MISSING_PROVIDER_NUM', NULL),
           if(parsed_date IS NULL, 'INVALID_WORK_DATE', NULL),
           if(coalesce(parsed_mdscensus, -1) < 0, 'INVALID_CENSUS_VALUE', NULL),
           if(length(trim(provnum, ' ')) > 6, 'INVALID_PROVIDER_NUM', NULL)
       ], lambda name: name IS NOT NULL) AS failed
FROM checked_rows
WHERE NOT is_amendment
