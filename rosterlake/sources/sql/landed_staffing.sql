-- The records of the staffing files under their bronze column names.
-- uses: inbox_records
SELECT record_id, table_name,
       fields[list_position(names, 'provnum')] AS provnum,
       fields[list_position(names, 'provname')] AS provname,
       fields[list_position(names, 'state')] AS state,
       fields[list_position(names, 'cy_qtr')] AS cy_qtr,
       fields[list_position(names, 'workdate')] AS workdate,
       fields[list_position(names, 'mdscensus')] AS mdscensus,
       fields[list_position(names, 'hrs_rn')] AS hrs_rn,
       fields[list_position(names, 'hrs_rn_emp')] AS hrs_rn_emp,
       fields[list_position(names, 'hrs_rn_ctr')] AS hrs_rn_ctr,
       fields[list_position(names, 'hrs_lpn')] AS hrs_lpn,
       fields[list_position(names, 'hrs_lpn_emp')] AS hrs_lpn_emp,
       fields[list_position(names, 'hrs_lpn_ctr')] AS hrs_lpn_ctr,
       fields[list_position(names, 'hrs_cna')] AS hrs_cna,
       fields[list_position(names, 'hrs_cna_emp')] AS hrs_cna_emp,
       fields[list_position(names, 'hrs_cna_ctr')] AS hrs_cna_ctr,
       source_file_name, ingestion_timestamp, ingestion_date
FROM inbox_records
WHERE starts_with(table_name, 'PBJ_Daily_Nurse_Staffing')
