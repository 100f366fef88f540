-- uses: dash_kpis_every_filter
SELECT total_nurse_hours, avg_census, avg_hprd, avg_contractor_pct,
       format('{:,}', round_even(total_nurse_hours, 0)::BIGINT) AS hours_label,
       format('{:,.1f}', avg_census) AS census_label,
       printf('%.2f', avg_hprd) AS hprd_label,
       printf('%.1f%%', avg_contractor_pct) AS contractor_label
FROM dash_kpis_every_filter
WHERE filter_level = 'all'
