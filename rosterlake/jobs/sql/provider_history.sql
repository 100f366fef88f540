-- uses: register_rows
WITH snapshots AS (
    SELECT ccn, provider_name, ownership_type, certified_beds,
           ingestion_timestamp::DATE AS valid_from
    FROM register_rows
    QUALIFY row_number() OVER (PARTITION BY ccn, ingestion_timestamp::DATE ORDER BY place) = 1
),
changes AS (
    SELECT * FROM snapshots
    WINDOW timeline AS (PARTITION BY ccn ORDER BY valid_from)
    QUALIFY provider_name IS DISTINCT FROM lag(provider_name) OVER timeline
         OR ownership_type IS DISTINCT FROM lag(ownership_type) OVER timeline
         OR certified_beds IS DISTINCT FROM lag(certified_beds) OVER timeline
)
SELECT ccn, (row_number() OVER timeline)::INT AS version_number,
       provider_name, ownership_type, certified_beds, valid_from,
       lead(valid_from) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY ccn ORDER BY valid_from)
