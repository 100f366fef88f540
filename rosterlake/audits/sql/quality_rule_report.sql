-- uses: rule_failures
SELECT rule_name, count(failed) AS failed_rows,
       count(*) FILTER (failed[1] = rule_name) AS first_failure_rows,
       count(*) FILTER (len(failed) = 1) AS only_failure_rows,
       100 * count(failed) / greatest((SELECT count(*) FROM rule_failures), 1) AS failed_pct
FROM (
    VALUES ('MISSING_PROVIDER_NUM'), ('INVALID_WORK_DATE'),
           ('INVALID_CENSUS_VALUE'), ('INVALID_PROVIDER_NUM')
) rules (rule_name)
LEFT JOIN rule_failures ON list_contains(failed, rule_name)
GROUP BY rule_name
