-- uses: landed_staffing as staffing_amendments, stream_gold_monthly
SELECT * FROM stream_gold_monthly
