-- uses: facility_distances, facility_scorecard
WITH staffed AS (
    SELECT * FROM facility_scorecard WHERE hprd IS NOT NULL AND contractor_hour_pct IS NOT NULL
)
SELECT own.ccn, own.hprd, own.contractor_hour_pct, count(peer.ccn) AS peer_count,
       avg(peer.hprd) AS peer_hprd, avg(peer.contractor_hour_pct) AS peer_contractor_pct
FROM staffed own
JOIN facility_distances d ON d.ccn = own.ccn AND km <= 25
LEFT JOIN staffed peer ON peer.ccn = d.other AND peer.ccn <> own.ccn
GROUP BY 1, 2, 3
