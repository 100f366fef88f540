-- uses: facility_days
WITH gaps AS (
    SELECT ccn, year_quarter,
           greatest(3.48 * mdscensus - total_nurse_hours, 0) AS total,
           greatest(0.55 * mdscensus - hrs_rn, 0) AS rn,
           greatest(2.45 * mdscensus - hrs_cna, 0) AS cna
    FROM facility_days
    WHERE mdscensus > 0
)
SELECT ccn, year_quarter, count(*) AS occupied_days,
       count(*) FILTER (total + rn + cna = 0) AS compliant_days,
       count(*) FILTER (total > 0) AS days_below_total,
       count(*) FILTER (rn > 0) AS days_below_rn,
       count(*) FILTER (cna > 0) AS days_below_cna,
       sum(rn)::DOUBLE AS missing_rn_hours, sum(cna)::DOUBLE AS missing_cna_hours,
       sum(greatest(total, rn + cna))::DOUBLE AS missing_hours
FROM gaps
GROUP BY ccn, year_quarter
