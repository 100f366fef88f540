-- uses: dash_main
SELECT * FROM dash_main
WHERE state = 'QV' AND provider_name = 'O''VARREL GLEN CARE CENTER'
ORDER BY year_month
