SELECT year, measure, CAST(rk AS INTEGER) AS rank, area_code, area_name, value FROM (
  SELECT *, row_number() OVER (PARTITION BY year, measure ORDER BY value DESC, area_code) AS rk FROM (
    SELECT * FROM (SELECT year, area_code, area_name, CAST(violent_crime AS DOUBLE) AS violent_crime, CAST(homicide AS DOUBLE) AS homicide, CAST(robbery AS DOUBLE) AS robbery, CAST(aggravated_assault AS DOUBLE) AS aggravated_assault, CAST(property_crime AS DOUBLE) AS property_crime, CAST(burglary AS DOUBLE) AS burglary, CAST(larceny AS DOUBLE) AS larceny, CAST(motor_vehicle_theft AS DOUBLE) AS motor_vehicle_theft, CAST(rape_final AS DOUBLE) AS rape_final FROM area_prepared WHERE year IN (1980, 1990, 2000, 2010, 2020)) UNPIVOT (value FOR measure IN (violent_crime, homicide, robbery, aggravated_assault, property_crime, burglary, larceny, motor_vehicle_theft, rape_final)))
  WHERE value IS NOT NULL) WHERE rk <= 5
