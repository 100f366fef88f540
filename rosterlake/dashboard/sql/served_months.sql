-- The fact rows that have a provider, as decimals, with the provider's details.
-- uses: facility_months, silver_provider
SELECT ccn, provider_name, m.state, p.state AS provider_state, city, ownership_type, certified_beds,
       m.* EXCLUDE (amended, ccn, state)
FROM facility_months m JOIN silver_provider p USING (ccn)
WHERE NOT amended
