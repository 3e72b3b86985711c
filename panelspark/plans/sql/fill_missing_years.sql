WITH spans AS (
  SELECT *, lead(year) OVER w AS y1,
         lead(CAST(population AS DOUBLE)) OVER w AS n_population, lead(CAST(violent_crime AS DOUBLE)) OVER w AS n_violent_crime,
         lead(CAST(homicide AS DOUBLE)) OVER w AS n_homicide, lead(CAST(robbery AS DOUBLE)) OVER w AS n_robbery,
         lead(CAST(aggravated_assault AS DOUBLE)) OVER w AS n_aggravated_assault,
         lead(CAST(property_crime AS DOUBLE)) OVER w AS n_property_crime, lead(CAST(burglary AS DOUBLE)) OVER w AS n_burglary,
         lead(CAST(larceny AS DOUBLE)) OVER w AS n_larceny, lead(CAST(motor_vehicle_theft AS DOUBLE)) OVER w AS n_motor_vehicle_theft,
         lead(rape_final) OVER w AS n_rape_final
  FROM area_prepared WINDOW w AS (PARTITION BY area_code ORDER BY year)
),
kept AS (
  SELECT year, area_code, state_abbr, false AS imputed, CAST(population AS DOUBLE) AS population, CAST(violent_crime AS DOUBLE) AS violent_crime,
         CAST(homicide AS DOUBLE) AS homicide, CAST(robbery AS DOUBLE) AS robbery, CAST(aggravated_assault AS DOUBLE) AS aggravated_assault,
         CAST(property_crime AS DOUBLE) AS property_crime, CAST(burglary AS DOUBLE) AS burglary, CAST(larceny AS DOUBLE) AS larceny,
         CAST(motor_vehicle_theft AS DOUBLE) AS motor_vehicle_theft, rape_final
  FROM area_prepared
),
missing AS (
  SELECT *, (t - year) / CAST(y1 - year AS DOUBLE) AS part
  FROM (SELECT *, CAST(unnest(range(year + 1, y1)) AS INTEGER) AS t FROM spans WHERE y1 > year + 1)
)
SELECT * FROM kept
UNION ALL
SELECT t, area_code, state_abbr, true, population + (n_population - population) * part,
       violent_crime + (n_violent_crime - violent_crime) * part, homicide + (n_homicide - homicide) * part,
       robbery + (n_robbery - robbery) * part, aggravated_assault + (n_aggravated_assault - aggravated_assault) * part,
       property_crime + (n_property_crime - property_crime) * part, burglary + (n_burglary - burglary) * part,
       larceny + (n_larceny - larceny) * part, motor_vehicle_theft + (n_motor_vehicle_theft - motor_vehicle_theft) * part,
       rape_final + (n_rape_final - rape_final) * part
FROM missing
