WITH r AS (
  SELECT s.region, sr.year, CAST(sum(sr.population) AS BIGINT) AS population, sum(sr.violent_crime) AS violent_crime, sum(sr.homicide) AS homicide, sum(sr.robbery) AS robbery, sum(sr.aggravated_assault) AS aggravated_assault, sum(sr.property_crime) AS property_crime, sum(sr.burglary) AS burglary, sum(sr.larceny) AS larceny, sum(sr.motor_vehicle_theft) AS motor_vehicle_theft, sum(sr.rape_final) AS rape_final
  FROM state_rollup sr JOIN states s ON sr.state_abbr = s.state_abbr GROUP BY s.region, sr.year
)
SELECT region, year, population, violent_crime / nullif(CAST(population AS DOUBLE), 0) AS violent_crime, homicide / nullif(CAST(population AS DOUBLE), 0) AS homicide, robbery / nullif(CAST(population AS DOUBLE), 0) AS robbery, aggravated_assault / nullif(CAST(population AS DOUBLE), 0) AS aggravated_assault, property_crime / nullif(CAST(population AS DOUBLE), 0) AS property_crime, burglary / nullif(CAST(population AS DOUBLE), 0) AS burglary, larceny / nullif(CAST(population AS DOUBLE), 0) AS larceny, motor_vehicle_theft / nullif(CAST(population AS DOUBLE), 0) AS motor_vehicle_theft, rape_final / nullif(CAST(population AS DOUBLE), 0) AS rape_final FROM r
