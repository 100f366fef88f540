-- uses: facility_days
WITH days AS (
    SELECT ccn, workdate, mdscensus, total_nurse_hours AS hours,
           quantile_disc(total_nurse_hours, 0.5) OVER (PARTITION BY ccn, year_month) AS usual
    FROM facility_days
    WHERE mdscensus > 0
)
SELECT ccn, workdate, mdscensus::DOUBLE AS mdscensus, hours::DOUBLE AS total_nurse_hours,
       usual::DOUBLE AS usual_hours, if(hours > usual, 'HIGH', 'LOW') AS direction
FROM days
WHERE usual > 0 AND (hours > 3 * usual OR 3 * hours < usual)
