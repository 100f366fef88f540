-- uses: facility_distances, silver_provider
WITH RECURSIVE reached AS (
    SELECT ccn, other FROM facility_distances WHERE ccn = other
    UNION
    SELECT r.ccn, d.other FROM reached r JOIN facility_distances d ON d.ccn = r.other AND km <= 3
)
SELECT r.ccn, min(other) AS area_id, count(*) AS area_facilities,
       sum(greatest(certified_beds, 0))::BIGINT AS area_beds
FROM reached r JOIN silver_provider p ON p.ccn = r.other
GROUP BY r.ccn
