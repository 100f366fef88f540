-- The records of the citation files under their bronze column names.
-- uses: inbox_records
SELECT table_name,
       fields[list_position(names, 'cms certification number (ccn)')] AS ccn,
       fields[list_position(names, 'survey date')] AS survey_date,
       fields[list_position(names, 'deficiency tag number')] AS deficiency_tag_number,
       fields[list_position(names, 'scope severity code')] AS scope_severity_code,
       fields[list_position(names, 'deficiency description')] AS deficiency_description,
       fields[list_position(names, 'deficiency category')] AS deficiency_category,
       fields[list_position(names, 'inspection cycle')] AS inspection_cycle,
       fields[list_position(names, 'standard deficiency')] AS standard_deficiency,
       fields[list_position(names, 'complaint deficiency')] AS complaint_deficiency,
       source_file_name, ingestion_timestamp, ingestion_date
FROM inbox_records
WHERE starts_with(table_name, 'NH_HealthCitations')
