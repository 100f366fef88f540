-- uses: census_steps
SELECT state, workdate, count(*) AS facility_count, count(step) AS compared_count,
       sum(mdscensus)::DOUBLE AS total_census,
       sum(if(step > 0, step, 0))::DOUBLE AS census_gains,
       sum(if(step < 0, -step, 0))::DOUBLE AS census_losses
FROM census_steps
GROUP BY state, workdate
