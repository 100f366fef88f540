-- uses: silver_provider
SELECT ccn, provider_name FROM silver_provider WHERE state = 'QV' ORDER BY provider_name NULLS LAST
