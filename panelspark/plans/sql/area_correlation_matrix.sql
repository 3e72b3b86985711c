WITH pairs AS (
WITH a AS (SELECT area_code, year, CAST(population AS DOUBLE) AS population, CAST(violent_crime AS DOUBLE) AS violent_crime, CAST(homicide AS DOUBLE) AS homicide, CAST(robbery AS DOUBLE) AS robbery, CAST(aggravated_assault AS DOUBLE) AS aggravated_assault, CAST(property_crime AS DOUBLE) AS property_crime, CAST(burglary AS DOUBLE) AS burglary, CAST(larceny AS DOUBLE) AS larceny, CAST(motor_vehicle_theft AS DOUBLE) AS motor_vehicle_theft, CAST(rape_final AS DOUBLE) AS rape_final FROM area_prepared),
pairs AS (SELECT s.m AS source, d.m AS destination FROM (SELECT unnest(['population', 'violent_crime', 'homicide', 'robbery', 'aggravated_assault', 'property_crime', 'burglary', 'larceny', 'motor_vehicle_theft', 'rape_final']) AS m) s, (SELECT unnest(['population', 'violent_crime', 'homicide', 'robbery', 'aggravated_assault', 'property_crime', 'burglary', 'larceny', 'motor_vehicle_theft', 'rape_final']) AS m) d),
l AS (SELECT * FROM (SELECT * FROM a UNPIVOT INCLUDE NULLS (value FOR measure IN (population, violent_crime, homicide, robbery, aggravated_assault, property_crime, burglary, larceny, motor_vehicle_theft, rape_final))))
SELECT x.area_code, p.source, p.destination,
       CASE WHEN p.source = p.destination AND (CASE WHEN regr_sxx(y.value, x.value) * regr_syy(y.value, x.value) = 0 OR regr_count(y.value, x.value) < 2 THEN NULL ELSE regr_sxy(y.value, x.value) / sqrt(regr_sxx(y.value, x.value) * regr_syy(y.value, x.value)) END) IS NOT NULL THEN 1.0 ELSE (CASE WHEN regr_sxx(y.value, x.value) * regr_syy(y.value, x.value) = 0 OR regr_count(y.value, x.value) < 2 THEN NULL ELSE regr_sxy(y.value, x.value) / sqrt(regr_sxx(y.value, x.value) * regr_syy(y.value, x.value)) END) END AS correlation
FROM pairs p JOIN l x ON x.measure = p.source JOIN l y ON y.measure = p.destination AND y.area_code = x.area_code AND y.year = x.year
GROUP BY x.area_code, p.source, p.destination
)
SELECT area_code, source,
       max(correlation) FILTER (WHERE destination = 'population') AS population,
       max(correlation) FILTER (WHERE destination = 'violent_crime') AS violent_crime,
       max(correlation) FILTER (WHERE destination = 'homicide') AS homicide,
       max(correlation) FILTER (WHERE destination = 'robbery') AS robbery,
       max(correlation) FILTER (WHERE destination = 'aggravated_assault') AS aggravated_assault,
       max(correlation) FILTER (WHERE destination = 'property_crime') AS property_crime,
       max(correlation) FILTER (WHERE destination = 'burglary') AS burglary,
       max(correlation) FILTER (WHERE destination = 'larceny') AS larceny,
       max(correlation) FILTER (WHERE destination = 'motor_vehicle_theft') AS motor_vehicle_theft,
       max(correlation) FILTER (WHERE destination = 'rape_final') AS rape_final
FROM pairs GROUP BY area_code, source
