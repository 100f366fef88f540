-- Each coefficient is the slope on that part of its regressor which the other doesn't explain.
-- uses: dash_occupancy
WITH points AS (
    SELECT *, x - z * regr_slope(x, z) OVER () AS own_x, z - x * regr_slope(z, x) OVER () AS own_z
    FROM (
        SELECT occupancy_rate_pct AS x, contractor_hour_pct AS z, monthly_hprd AS y
        FROM dash_occupancy
        WHERE avg_daily_census > 0
    )
),
fitted AS (
    SELECT *, regr_slope(y, own_x) OVER () AS per_x, regr_slope(y, own_z) OVER () AS per_z
    FROM points
    QUALIFY abs(corr(x, z) OVER ()) < 1 - 1e-12
)
SELECT (SELECT count(*) FROM points) AS row_count,
       avg(y - per_x * x - per_z * z) AS intercept,
       min(per_x) AS occupancy_coefficient, min(per_z) AS contractor_coefficient,
       1 - var_pop(y - per_x * x - per_z * z) / nullif(var_pop(y), 0) AS r_squared
FROM fitted
