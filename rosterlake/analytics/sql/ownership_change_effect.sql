-- uses: provider_history, facility_days
WITH changes AS (
    SELECT ccn, valid_from AS changed_on,
           lag(ownership_type) OVER (PARTITION BY ccn ORDER BY valid_from) AS former_owner,
           ownership_type AS owner
    FROM provider_history
    WHERE ownership_type <> ''
    QUALIFY lower(owner) <> lower(former_owner)
),
sides AS (
    SELECT c.ccn, changed_on, workdate >= changed_on AS is_after, count(*) AS days,
           if(sum(mdscensus) > 0, sum(total_nurse_hours) / sum(mdscensus), NULL) AS hprd,
           if(sum(total_nurse_hours) > 0,
              100 * sum(total_contract_hours) / sum(total_nurse_hours), NULL) AS pct
    FROM changes c
    JOIN facility_days d ON d.ccn = c.ccn AND workdate BETWEEN changed_on - 90 AND changed_on + 89
    GROUP BY 1, 2, 3
)
SELECT c.*,
       coalesce(b.days, 0) AS before_days, b.hprd AS before_hprd, b.pct AS before_contractor_pct,
       coalesce(a.days, 0) AS after_days, a.hprd AS after_hprd, a.pct AS after_contractor_pct,
       a.hprd - b.hprd AS hprd_change
FROM changes c
LEFT JOIN (FROM sides WHERE NOT is_after) b USING (ccn, changed_on)
LEFT JOIN (FROM sides WHERE is_after) a USING (ccn, changed_on)
