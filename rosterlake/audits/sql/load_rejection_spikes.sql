-- uses: stream_quality_monitor
WITH loads AS (
    SELECT load_date, row_count,
           missing_provider_rows + invalid_date_rows + invalid_census_rows AS rejected_rows
    FROM stream_quality_monitor
),
compared AS (
    SELECT *, (sum(rejected_rows) OVER past + 0.5) / (sum(row_count) OVER past + 1) AS usual
    FROM loads
    WINDOW past AS (
        ORDER BY load_date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT load_date, row_count, rejected_rows,
       100 * rejected_rows / row_count AS rejected_pct, 100 * usual AS usual_pct,
       (rejected_rows - row_count * usual) / sqrt(row_count * usual * (1 - usual)) AS z_score
FROM compared
WHERE rejected_pct >= 2 * usual_pct AND z_score >= 4
