-- uses: silver_provider
SELECT * FROM silver_provider
