-- uses: typed_rows, facility_days
WITH closing AS (
    SELECT * FROM typed_rows
    WHERE quarantine_reason IS NULL AND NOT is_amendment
      AND ingestion_timestamp::DATE <= last_day(workdate) + 15
    QUALIFY row_number() OVER (
        PARTITION BY ccn, workdate
        ORDER BY ingestion_timestamp DESC, state DESC NULLS LAST, figures DESC) = 1
)
SELECT ccn, f.year_month,
       count(c.figures) AS closing_days,
       count(*) - count(c.figures) AS late_days,
       count(c.figures) FILTER (c.figures <> f.figures OR c.state IS DISTINCT FROM f.state)
           AS corrected_days,
       coalesce(sum(c.total_nurse_hours), 0)::DOUBLE AS closing_hours,
       sum(f.total_nurse_hours)::DOUBLE AS final_hours,
       closing_hours / nullif(sum(c.mdscensus), 0) AS closing_hprd,
       final_hours / nullif(sum(f.mdscensus), 0) AS final_hprd
FROM facility_days f LEFT JOIN closing c USING (ccn, workdate)
GROUP BY 1, 2
HAVING late_days + corrected_days > 0
