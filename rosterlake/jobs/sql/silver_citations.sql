WITH stripped AS (
    SELECT trim(replace(COLUMNS(* EXCLUDE ingestion_timestamp), '"', ''), ' ') FROM citations_raw
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(
                    COLUMNS('^(.*_number|.*_cycle)$'),
                    '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                THEN TRY_CAST(trunc(TRY_CAST(COLUMNS('^(.*_number|.*_cycle)$') AS DOUBLE)) AS INT)
           END AS "parsed_\1"
    FROM stripped
    WHERE ccn <> ''
)
SELECT lpad(ccn, 6, '0') AS ccn,
       CASE WHEN regexp_full_match(survey_date, '\d{4}-\d\d-\d\d') AND survey_date NOT LIKE '0000%'
            THEN TRY_CAST(survey_date AS DATE) END AS survey_date,
       parsed_deficiency_tag_number AS deficiency_tag_number,
       scope_severity_code, deficiency_description, deficiency_category,
       parsed_inspection_cycle AS inspection_cycle,
       standard_deficiency AS is_standard_deficiency,
       complaint_deficiency AS is_complaint_deficiency
FROM parsed
