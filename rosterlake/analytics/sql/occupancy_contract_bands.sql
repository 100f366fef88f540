-- uses: dash_occupancy
SELECT least(floor(occupancy_rate_pct / 10) * 10, 100)::INT AS occupancy_band,
       contractor_hour_pct > 0 AS uses_contractors,
       count(*) AS row_count, count(DISTINCT ccn) AS facility_count,
       avg(monthly_hprd) AS avg_hprd, median(monthly_hprd) AS median_hprd
FROM dash_occupancy
GROUP BY 1, 2
