-- uses: served_months, facility_days
WITH weights AS (
    SELECT ccn, state, year_month, sum(mdscensus) AS residents, sum(total_nurse_hours) AS hours
    FROM facility_days
    GROUP BY ALL
),
kept AS (
    SELECT selection, m.*, residents, hours
    FROM served_months m
    JOIN weights w
      ON m.ccn = w.ccn AND m.year_month = w.year_month AND m.state IS NOT DISTINCT FROM w.state
    JOIN (VALUES ('state'), ('facility'), ('state_facility'), ('ccn')) s (selection)
      ON (selection NOT LIKE '%state%' OR m.state = 'QV')
     AND (selection NOT LIKE '%facility' OR provider_name = 'O''VARREL GLEN CARE CENTER')
     AND (selection <> 'ccn' OR m.ccn = '047310')
),
wide AS (
    SELECT selection, 'dash_kpis' AS frame_name, 1 AS row_position,
           sum(total_nurse_hours)::DOUBLE AS total_nurse_hours, avg(avg_daily_census) AS avg_census,
           avg(monthly_hprd) AS avg_hprd, avg(contractor_hour_pct) AS avg_contractor_pct
    FROM kept GROUP BY selection
    UNION ALL BY NAME
    SELECT selection, 'dash_trend_hprd' AS frame_name, year_month,
           row_number() OVER (PARTITION BY selection ORDER BY year_month) AS row_position,
           avg(monthly_hprd) AS monthly_hprd,
           if(sum(residents) > 0, sum(hours) / sum(residents), 0) AS weighted_hprd
    FROM kept GROUP BY selection, year_month
    UNION ALL BY NAME
    SELECT selection, 'dash_hours_by_month' AS frame_name, year_month,
           row_number() OVER (PARTITION BY selection ORDER BY year_month) AS row_position,
           sum(COLUMNS('^total_(rn|lpn|cna|contract)_hours$'))::DOUBLE
    FROM kept GROUP BY selection, year_month
    UNION ALL BY NAME
    SELECT selection, 'dash_rank_contractor' AS frame_name, provider_name, state, ownership_type,
           avg(contractor_hour_pct) AS contractor_hour_pct, avg(monthly_hprd) AS monthly_hprd,
           row_number() OVER (
               PARTITION BY selection
               ORDER BY avg(contractor_hour_pct) DESC, provider_name, state, ownership_type
           ) AS row_position
    FROM kept
    WHERE provider_name IS NOT NULL AND state IS NOT NULL AND ownership_type IS NOT NULL
    GROUP BY selection, provider_name, state, ownership_type
    QUALIFY row_position <= 10
)
SELECT selection, frame_name, row_position::INT AS row_position, measure,
       year_month, provider_name, state, ownership_type, measure_value
FROM (
    UNPIVOT wide ON COLUMNS('^(avg|total|monthly|weighted|contractor)_')
    INTO NAME measure VALUE measure_value
)
