-- uses: facility_days
SELECT earlier.ccn, earlier.workdate + 1 AS gap_start, later.workdate - 1 AS gap_end,
       (later.workdate - earlier.workdate - 1)::INT AS missing_days
FROM facility_days earlier
ASOF JOIN facility_days later ON earlier.ccn = later.ccn AND earlier.workdate < later.workdate
WHERE later.workdate - earlier.workdate > 1
