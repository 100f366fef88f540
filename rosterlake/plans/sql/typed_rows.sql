-- The same rows, valid or not, with silver's columns.
-- uses: checked_rows
WITH typed AS (
    SELECT is_amendment, quarantine_reason, ingestion_timestamp, workdate AS delivered_date,
           source_file_name,
           lpad(trim(provnum, ' '), 6, '0') AS ccn,
           parsed_date AS workdate,
           nullif(trim(state, ' '), '') AS state,
           parsed_mdscensus AS mdscensus,
           coalesce(COLUMNS('^parsed_(hrs_.*)$'), 0) AS "\1"
    FROM checked_rows
)
SELECT *,
       strftime(workdate, '%Y-%m') AS year_month,
       strftime(workdate, '%Y') || 'Q' || quarter(workdate) AS year_quarter,
       hrs_rn + hrs_lpn + hrs_cna AS total_nurse_hours,
       hrs_rn_ctr + hrs_lpn_ctr + hrs_cna_ctr AS total_contract_hours,
       if(mdscensus > 0, total_nurse_hours / mdscensus, 0) AS nurse_hours_per_resident_day,
       [mdscensus, hrs_rn, hrs_rn_emp, hrs_rn_ctr, hrs_lpn, hrs_lpn_emp, hrs_lpn_ctr,
        hrs_cna, hrs_cna_emp, hrs_cna_ctr] AS figures
FROM typed
