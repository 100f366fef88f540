-- The winning valid row of each facility day, amendments included.
-- uses: typed_rows
SELECT * FROM typed_rows
WHERE quarantine_reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY ccn, workdate
    ORDER BY ingestion_timestamp DESC, state DESC NULLS LAST, figures DESC) = 1
