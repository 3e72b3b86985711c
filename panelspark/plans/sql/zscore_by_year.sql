SELECT year, area_code, area_name,
  CASE WHEN violent_crime IS NULL THEN NULL WHEN count(violent_crime) OVER w <= 1 OR stddev_samp(violent_crime) OVER w = 0 OR stddev_samp(violent_crime) OVER w IS NULL THEN 0.0 ELSE (violent_crime - avg(violent_crime) OVER w) / stddev_samp(violent_crime) OVER w END AS violent_crime,
  CASE WHEN homicide IS NULL THEN NULL WHEN count(homicide) OVER w <= 1 OR stddev_samp(homicide) OVER w = 0 OR stddev_samp(homicide) OVER w IS NULL THEN 0.0 ELSE (homicide - avg(homicide) OVER w) / stddev_samp(homicide) OVER w END AS homicide,
  CASE WHEN robbery IS NULL THEN NULL WHEN count(robbery) OVER w <= 1 OR stddev_samp(robbery) OVER w = 0 OR stddev_samp(robbery) OVER w IS NULL THEN 0.0 ELSE (robbery - avg(robbery) OVER w) / stddev_samp(robbery) OVER w END AS robbery,
  CASE WHEN aggravated_assault IS NULL THEN NULL WHEN count(aggravated_assault) OVER w <= 1 OR stddev_samp(aggravated_assault) OVER w = 0 OR stddev_samp(aggravated_assault) OVER w IS NULL THEN 0.0 ELSE (aggravated_assault - avg(aggravated_assault) OVER w) / stddev_samp(aggravated_assault) OVER w END AS aggravated_assault,
  CASE WHEN property_crime IS NULL THEN NULL WHEN count(property_crime) OVER w <= 1 OR stddev_samp(property_crime) OVER w = 0 OR stddev_samp(property_crime) OVER w IS NULL THEN 0.0 ELSE (property_crime - avg(property_crime) OVER w) / stddev_samp(property_crime) OVER w END AS property_crime,
  CASE WHEN burglary IS NULL THEN NULL WHEN count(burglary) OVER w <= 1 OR stddev_samp(burglary) OVER w = 0 OR stddev_samp(burglary) OVER w IS NULL THEN 0.0 ELSE (burglary - avg(burglary) OVER w) / stddev_samp(burglary) OVER w END AS burglary,
  CASE WHEN larceny IS NULL THEN NULL WHEN count(larceny) OVER w <= 1 OR stddev_samp(larceny) OVER w = 0 OR stddev_samp(larceny) OVER w IS NULL THEN 0.0 ELSE (larceny - avg(larceny) OVER w) / stddev_samp(larceny) OVER w END AS larceny,
  CASE WHEN motor_vehicle_theft IS NULL THEN NULL WHEN count(motor_vehicle_theft) OVER w <= 1 OR stddev_samp(motor_vehicle_theft) OVER w = 0 OR stddev_samp(motor_vehicle_theft) OVER w IS NULL THEN 0.0 ELSE (motor_vehicle_theft - avg(motor_vehicle_theft) OVER w) / stddev_samp(motor_vehicle_theft) OVER w END AS motor_vehicle_theft,
  CASE WHEN rape_final IS NULL THEN NULL WHEN count(rape_final) OVER w <= 1 OR stddev_samp(rape_final) OVER w = 0 OR stddev_samp(rape_final) OVER w IS NULL THEN 0.0 ELSE (rape_final - avg(rape_final) OVER w) / stddev_samp(rape_final) OVER w END AS rape_final
FROM (SELECT year, area_code, area_name, CAST(violent_crime AS DOUBLE) AS violent_crime, CAST(homicide AS DOUBLE) AS homicide, CAST(robbery AS DOUBLE) AS robbery, CAST(aggravated_assault AS DOUBLE) AS aggravated_assault, CAST(property_crime AS DOUBLE) AS property_crime, CAST(burglary AS DOUBLE) AS burglary, CAST(larceny AS DOUBLE) AS larceny, CAST(motor_vehicle_theft AS DOUBLE) AS motor_vehicle_theft, CAST(rape_final AS DOUBLE) AS rape_final FROM area_prepared)
WINDOW w AS (PARTITION BY year)
