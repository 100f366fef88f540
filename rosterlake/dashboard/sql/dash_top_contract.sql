-- uses: served_months
SELECT provider_name, state, city, ownership_type, total_contract_hours,
       sign(share) * ((2 * abs(share) + months) // (2 * months)) / 100 AS avg_contractor_pct
FROM (
    SELECT provider_name, provider_state AS state, city, ownership_type, count(*) AS months,
           sum(total_contract_hours)::DOUBLE AS total_contract_hours,
           sum(100 * contractor_hour_pct)::BIGINT AS share
    FROM served_months
    GROUP BY 1, 2, 3, 4
)
ORDER BY 5 DESC, 1, 2, 3, 4
LIMIT 10
