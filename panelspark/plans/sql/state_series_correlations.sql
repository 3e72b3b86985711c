WITH l AS (SELECT year, state_abbr, measure, value FROM (SELECT * FROM (SELECT year, state_abbr, CAST(population AS DOUBLE) AS population, CAST(violent_crime AS DOUBLE) AS violent_crime, CAST(homicide AS DOUBLE) AS homicide, CAST(robbery AS DOUBLE) AS robbery, CAST(aggravated_assault AS DOUBLE) AS aggravated_assault, CAST(property_crime AS DOUBLE) AS property_crime, CAST(burglary AS DOUBLE) AS burglary, CAST(larceny AS DOUBLE) AS larceny, CAST(motor_vehicle_theft AS DOUBLE) AS motor_vehicle_theft, CAST(rape_final AS DOUBLE) AS rape_final FROM state_rollup) UNPIVOT INCLUDE NULLS (value FOR measure IN (population, violent_crime, homicide, robbery, aggravated_assault, property_crime, burglary, larceny, motor_vehicle_theft, rape_final)))),
r AS (
SELECT x.state_abbr AS source_state, x.measure AS source_measure, y.state_abbr AS dest_state, y.measure AS dest_measure,
       CASE WHEN x.state_abbr = y.state_abbr AND x.measure = y.measure AND (CASE WHEN regr_sxx(y.value, x.value) * regr_syy(y.value, x.value) = 0 OR regr_count(y.value, x.value) < 2 THEN NULL ELSE regr_sxy(y.value, x.value) / sqrt(regr_sxx(y.value, x.value) * regr_syy(y.value, x.value)) END) IS NOT NULL THEN 1.0 ELSE (CASE WHEN regr_sxx(y.value, x.value) * regr_syy(y.value, x.value) = 0 OR regr_count(y.value, x.value) < 2 THEN NULL ELSE regr_sxy(y.value, x.value) / sqrt(regr_sxx(y.value, x.value) * regr_syy(y.value, x.value)) END) END AS correlation
FROM l x JOIN l y ON x.year = y.year
GROUP BY x.state_abbr, x.measure, y.state_abbr, y.measure

),
series AS (SELECT DISTINCT state_abbr, measure FROM l)
SELECT s.state_abbr AS source_state, s.measure AS source_measure, d.state_abbr AS dest_state, d.measure AS dest_measure, r.correlation
FROM series s CROSS JOIN series d
LEFT JOIN r ON r.source_state = s.state_abbr AND r.source_measure = s.measure AND r.dest_state = d.state_abbr AND r.dest_measure = d.measure
