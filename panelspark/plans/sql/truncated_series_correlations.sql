WITH l AS (SELECT year, state_abbr || '_' || measure AS series, value FROM (SELECT * FROM (SELECT year, state_abbr, CAST(population AS DOUBLE) AS population, CAST(violent_crime AS DOUBLE) AS violent_crime, CAST(homicide AS DOUBLE) AS homicide, CAST(robbery AS DOUBLE) AS robbery, CAST(aggravated_assault AS DOUBLE) AS aggravated_assault, CAST(property_crime AS DOUBLE) AS property_crime, CAST(burglary AS DOUBLE) AS burglary, CAST(larceny AS DOUBLE) AS larceny, CAST(motor_vehicle_theft AS DOUBLE) AS motor_vehicle_theft, CAST(trunc(rape_final) AS DOUBLE) AS rape_final FROM state_rollup) UNPIVOT INCLUDE NULLS (value FOR measure IN (population, violent_crime, homicide, robbery, aggravated_assault, property_crime, burglary, larceny, motor_vehicle_theft, rape_final)))),
chosen AS (SELECT DISTINCT series FROM l ORDER BY CAST(series AS BLOB) LIMIT 10),
s AS (SELECT l.* FROM l SEMI JOIN chosen USING (series))
SELECT x.series AS source, y.series AS destination,
       CASE WHEN x.series = y.series AND (CASE WHEN regr_sxx(y.value, x.value) * regr_syy(y.value, x.value) = 0 OR regr_count(y.value, x.value) < 2 THEN NULL ELSE regr_sxy(y.value, x.value) / sqrt(regr_sxx(y.value, x.value) * regr_syy(y.value, x.value)) END) IS NOT NULL THEN 1.0 ELSE (CASE WHEN regr_sxx(y.value, x.value) * regr_syy(y.value, x.value) = 0 OR regr_count(y.value, x.value) < 2 THEN NULL ELSE regr_sxy(y.value, x.value) / sqrt(regr_sxx(y.value, x.value) * regr_syy(y.value, x.value)) END) END AS correlation
FROM s x JOIN s y ON x.year = y.year
GROUP BY x.series, y.series
