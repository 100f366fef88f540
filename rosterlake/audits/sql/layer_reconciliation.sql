-- uses: typed_rows, facility_days, gold_fact_monthly
SELECT year_month, bronze_rows, quarantined_rows, superseded_rows,
       coalesce(silver_rows, 0) AS silver_rows, coalesce(gold_rows, 0) AS gold_rows,
       coalesce(silver_hours, 0) AS silver_hours, coalesce(gold_hours, 0) AS gold_hours
FROM (
    SELECT year_month, count(*) AS bronze_rows, count(quarantine_reason) AS quarantined_rows,
           count(*) FILTER (quarantine_reason IS NULL)
               - count(DISTINCT (ccn, workdate)) FILTER (quarantine_reason IS NULL)
               AS superseded_rows
    FROM typed_rows
    WHERE NOT is_amendment
    GROUP BY year_month
)
LEFT JOIN (
    SELECT year_month, count(*) AS silver_rows, sum(total_nurse_hours)::DOUBLE AS silver_hours
    FROM facility_days
    GROUP BY year_month
) USING (year_month)
LEFT JOIN (
    SELECT year_month, count(*) AS gold_rows, sum(total_nurse_hours) AS gold_hours
    FROM gold_fact_monthly
    GROUP BY year_month
) USING (year_month)
