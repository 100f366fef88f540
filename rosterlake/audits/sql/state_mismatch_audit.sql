-- uses: served_months
SELECT ccn, state, provider_state,
       CASE WHEN state IS NULL OR coalesce(provider_state, '') = '' THEN 'MISSING'
            WHEN lower(state) = lower(provider_state) THEN 'CASE'
            ELSE 'OTHER_STATE' END AS problem,
       count(*) AS month_count, sum(total_nurse_hours)::DOUBLE AS total_nurse_hours
FROM served_months
WHERE (state = provider_state) IS NOT TRUE
GROUP BY 1, 2, 3
