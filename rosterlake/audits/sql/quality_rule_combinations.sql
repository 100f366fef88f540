-- uses: rule_failures
SELECT array_to_string(failed, ' + ') AS failed_rules, len(failed)::INT AS rule_count,
       count(*) AS row_count
FROM rule_failures
WHERE len(failed) > 0
GROUP BY failed
