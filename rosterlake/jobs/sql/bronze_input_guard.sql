-- uses: workflow_restart
SELECT attempt, table_name, run_status, row_count
FROM workflow_restart,
     (VALUES (1, 'SUCCEEDED'), (2, 'FAILED'), (3, 'FAILED')) t (attempt, run_status)
