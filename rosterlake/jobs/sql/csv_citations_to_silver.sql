-- uses: landed_citations as citations_raw, silver_citations
SELECT * FROM silver_citations
