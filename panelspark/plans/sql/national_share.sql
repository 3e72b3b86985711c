WITH t AS (SELECT year, measure, sum(value) AS total FROM (
  SELECT * FROM (SELECT year, area_code, CAST(violent_crime AS DOUBLE) AS violent_crime, CAST(homicide AS DOUBLE) AS homicide, CAST(robbery AS DOUBLE) AS robbery, CAST(aggravated_assault AS DOUBLE) AS aggravated_assault, CAST(property_crime AS DOUBLE) AS property_crime, CAST(burglary AS DOUBLE) AS burglary, CAST(larceny AS DOUBLE) AS larceny, CAST(motor_vehicle_theft AS DOUBLE) AS motor_vehicle_theft, CAST(rape_final AS DOUBLE) AS rape_final FROM area_prepared) UNPIVOT INCLUDE NULLS (value FOR measure IN (violent_crime, homicide, robbery, aggravated_assault, property_crime, burglary, larceny, motor_vehicle_theft, rape_final))) GROUP BY year, measure),
v AS (SELECT * FROM (
  SELECT * FROM (SELECT year, area_code, CAST(violent_crime AS DOUBLE) AS violent_crime, CAST(homicide AS DOUBLE) AS homicide, CAST(robbery AS DOUBLE) AS robbery, CAST(aggravated_assault AS DOUBLE) AS aggravated_assault, CAST(property_crime AS DOUBLE) AS property_crime, CAST(burglary AS DOUBLE) AS burglary, CAST(larceny AS DOUBLE) AS larceny, CAST(motor_vehicle_theft AS DOUBLE) AS motor_vehicle_theft, CAST(rape_final AS DOUBLE) AS rape_final FROM area_prepared) UNPIVOT INCLUDE NULLS (value FOR measure IN (violent_crime, homicide, robbery, aggravated_assault, property_crime, burglary, larceny, motor_vehicle_theft, rape_final))))
SELECT v.year, v.area_code, v.measure, v.value / nullif(t.total, 0) AS share
FROM v JOIN t USING (year, measure)
