-- uses: served_months
SELECT state, ownership_type, facility_count,
       (census + 5 * months) // (10 * months) / 10 AS avg_daily_census,
       sign(hprd) * ((2 * abs(hprd) + months) // (2 * months)) / 100 AS avg_state_hprd,
       sign(share) * ((2 * abs(share) + months) // (2 * months)) / 100 AS avg_contractor_share_pct
FROM (
    SELECT provider_state AS state, ownership_type, count(DISTINCT ccn) AS facility_count,
           count(*) AS months, sum(100 * avg_daily_census)::BIGINT AS census,
           sum(100 * monthly_hprd)::BIGINT AS hprd, sum(100 * contractor_hour_pct)::BIGINT AS share
    FROM served_months
    GROUP BY 1, 2
)
ORDER BY state NULLS LAST, avg_state_hprd DESC
