-- uses: dash_rank_contractor
SELECT *,
       printf('%.2f%%', round_even(round(100 * contractor_hour_pct, 7), 0) / 100 + 0)
           AS contractor_label,
       printf('%.2f', round_even(round(100 * monthly_hprd, 7), 0) / 100 + 0) AS hprd_label
FROM dash_rank_contractor
