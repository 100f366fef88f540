SELECT lpad(source_key, 6, '0') AS ccn, count(DISTINCT source_key) AS source_key_count,
       count(*) AS row_count,
       count(*) FILTER (length(source_key) < 6) AS padded_rows,
       count(*) FILTER (length(source_key) > 6) AS cut_rows
FROM (
    SELECT trim(provnum, ' ') AS source_key FROM staffing_raw
    UNION ALL SELECT trim(replace(ccn, '"', ''), ' ') FROM providers_raw
    UNION ALL SELECT trim(replace(ccn, '"', ''), ' ') FROM citations_raw
)
WHERE source_key <> ''
GROUP BY 1
HAVING source_key_count > 1
