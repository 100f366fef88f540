-- uses: facility_days
SELECT ccn, year_month, count(*) AS reported_days,
       count(*) FILTER (
           abs(hrs_rn - hrs_rn_emp - hrs_rn_ctr) > 0.01
           OR abs(hrs_lpn - hrs_lpn_emp - hrs_lpn_ctr) > 0.01
           OR abs(hrs_cna - hrs_cna_emp - hrs_cna_ctr) > 0.01
       ) AS split_mismatch_days,
       count(*) FILTER (list_min(figures) < 0) AS negative_days,
       count(*) FILTER (mdscensus > 0 AND total_nurse_hours <= 0) AS unstaffed_days,
       count(*) FILTER (mdscensus = 0 AND total_nurse_hours > 0) AS empty_staffed_days
FROM facility_days
GROUP BY ccn, year_month
HAVING split_mismatch_days + negative_days + unstaffed_days + empty_staffed_days > 0
