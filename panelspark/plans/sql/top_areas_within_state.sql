WITH r AS (
  SELECT state_abbr, year, area_code, violent_crime / nullif(CAST(population AS DOUBLE), 0) AS violent_crime, homicide / nullif(CAST(population AS DOUBLE), 0) AS homicide, robbery / nullif(CAST(population AS DOUBLE), 0) AS robbery, aggravated_assault / nullif(CAST(population AS DOUBLE), 0) AS aggravated_assault, property_crime / nullif(CAST(population AS DOUBLE), 0) AS property_crime, burglary / nullif(CAST(population AS DOUBLE), 0) AS burglary, larceny / nullif(CAST(population AS DOUBLE), 0) AS larceny, motor_vehicle_theft / nullif(CAST(population AS DOUBLE), 0) AS motor_vehicle_theft, rape_final / nullif(CAST(population AS DOUBLE), 0) AS rape_final
  FROM area_prepared WHERE state_abbr <> 'TOTAL'
)
SELECT state_abbr, year, measure, CAST(rk AS INTEGER) AS rank, area_code, rate FROM (
  SELECT *, row_number() OVER (PARTITION BY state_abbr, year, measure ORDER BY rate DESC, area_code) AS rk FROM (
    SELECT * FROM r UNPIVOT (rate FOR measure IN (violent_crime, homicide, robbery, aggravated_assault, property_crime, burglary, larceny, motor_vehicle_theft, rape_final)))
  WHERE rate IS NOT NULL) WHERE rk <= 5
