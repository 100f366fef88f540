-- uses: served_months
SELECT year_month, sum(COLUMNS('^total_(rn|lpn|cna|contract)_hours$'))::DOUBLE
FROM served_months
GROUP BY year_month
ORDER BY year_month
