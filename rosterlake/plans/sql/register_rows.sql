-- Every register row with a key, cleaned, and its place among the facility's rows, latest first.
WITH stripped AS (
    SELECT ingestion_timestamp, trim(replace(COLUMNS(* EXCLUDE ingestion_timestamp), '"', ''), ' ')
    FROM providers_raw
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(
                    COLUMNS('^(.*beds|.*turnover|l.*itude)$'),
                    '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                THEN TRY_CAST(COLUMNS('^(.*beds|.*turnover|l.*itude)$') AS DOUBLE)
           END AS "parsed_\1"
    FROM stripped
    WHERE ccn <> ''
),
typed AS (
    SELECT lpad(ccn, 6, '0') AS ccn, ingestion_timestamp, provider_name, city_town AS city, state,
           lpad(zip_code, 5, '0') AS zip_code, county_parish AS county, ownership_type,
           coalesce(TRY_CAST(trunc(parsed_number_of_certified_beds) AS INT), 0) AS certified_beds,
           parsed_total_nursing_staff_turnover AS total_nursing_turnover_pct,
           parsed_registered_nurse_turnover AS rn_turnover_pct,
           parsed_latitude AS latitude, parsed_longitude AS longitude
    FROM parsed
)
SELECT *,
       row_number() OVER (
           PARTITION BY ccn
           ORDER BY ingestion_timestamp DESC, provider_name DESC, city DESC, state DESC,
                    zip_code DESC, county DESC, ownership_type DESC, certified_beds DESC,
                    total_nursing_turnover_pct DESC, rn_turnover_pct DESC, latitude DESC,
                    longitude DESC) AS place
FROM typed
