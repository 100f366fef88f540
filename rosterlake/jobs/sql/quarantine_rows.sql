-- uses: checked_rows
SELECT provnum, provname, state, cy_qtr, workdate, mdscensus, COLUMNS('^hrs_'),
       source_file_name, ingestion_date, quarantine_reason
FROM checked_rows
WHERE quarantine_reason IS NOT NULL AND NOT is_amendment
