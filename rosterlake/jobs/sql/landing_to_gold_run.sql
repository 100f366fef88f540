-- uses: landed_staffing as staffing_raw, landed_providers as providers_raw, dash_main
SELECT * FROM dash_main
