-- uses: silver_provider
SELECT DISTINCT state FROM silver_provider ORDER BY state NULLS LAST
