-- uses: dash_states, dash_providers, dash_main
-- uses: dash_occupancy, dash_top_contract, dash_state_ownership
WITH selected AS (SELECT * FROM dash_main WHERE state = 'QV'),
views AS (
    SELECT 'dash_main' AS frame_name, count(*) AS row_count FROM selected
    UNION ALL SELECT 'dash_kpis', 1
    UNION ALL SELECT 'dash_trend_hprd', count(DISTINCT year_month) FROM selected
    UNION ALL SELECT 'dash_hours_by_month', count(DISTINCT year_month) FROM selected
    UNION ALL SELECT 'dash_occupancy', count(*) FROM dash_occupancy
    UNION ALL SELECT 'dash_top_contract', count(*) FROM dash_top_contract
    UNION ALL SELECT 'dash_state_ownership', count(*) FROM dash_state_ownership
    UNION ALL
    SELECT 'dash_rank_contractor', least(10, count(DISTINCT (provider_name, ownership_type)))
    FROM selected
    WHERE provider_name IS NOT NULL AND ownership_type IS NOT NULL
)
SELECT frame_name, if(EXISTS (FROM selected), row_count, 0) AS row_count FROM views
UNION ALL SELECT 'dash_states', count(*) FROM dash_states
UNION ALL SELECT 'dash_providers', count(*) FROM dash_providers
