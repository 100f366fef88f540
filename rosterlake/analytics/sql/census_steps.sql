-- Each facility day with the census of the day before, and the change since.
-- uses: facility_days
SELECT today.*, earlier.mdscensus AS previous_census, today.mdscensus - earlier.mdscensus AS step
FROM facility_days today
LEFT JOIN facility_days earlier ON earlier.ccn = today.ccn AND earlier.workdate = today.workdate - 1
