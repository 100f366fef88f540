-- uses: inbox_records
SELECT record_id, table_name, len(names)::INT AS expected_fields, len(fields)::INT AS found_fields,
       if(len(fields) < len(names), 'SHORT', 'LONG') AS problem
FROM inbox_records
WHERE len(fields) <> len(names)
