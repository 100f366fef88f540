-- The records of the register files under their bronze column names.
-- uses: inbox_records
SELECT table_name,
       fields[list_position(names, 'cms certification number (ccn)')] AS ccn,
       fields[list_position(names, 'provider name')] AS provider_name,
       fields[list_position(names, 'city/town')] AS city_town,
       fields[list_position(names, 'state')] AS state,
       fields[list_position(names, 'zip code')] AS zip_code,
       fields[list_position(names, 'county/parish')] AS county_parish,
       fields[list_position(names, 'ownership type')] AS ownership_type,
       fields[list_position(names, 'number of certified beds')] AS number_of_certified_beds,
       fields[list_position(names, 'total nursing staff turnover')] AS total_nursing_staff_turnover,
       fields[list_position(names, 'registered nurse turnover')] AS registered_nurse_turnover,
       fields[list_position(names, 'latitude')] AS latitude,
       fields[list_position(names, 'longitude')] AS longitude,
       source_file_name, ingestion_timestamp, ingestion_date
FROM inbox_records
WHERE starts_with(table_name, 'NH_ProviderInfo')
