SELECT year, area_code, area_name,
       CASE WHEN m = 0 THEN CAST(population AS DOUBLE) ELSE CAST(population AS DOUBLE) / m END AS population,
       CASE WHEN m = 0 THEN CAST(violent_crime AS DOUBLE) ELSE CAST(violent_crime AS DOUBLE) / m END AS violent_crime,
       CASE WHEN m = 0 THEN CAST(homicide AS DOUBLE) ELSE CAST(homicide AS DOUBLE) / m END AS homicide,
       CASE WHEN m = 0 THEN CAST(robbery AS DOUBLE) ELSE CAST(robbery AS DOUBLE) / m END AS robbery,
       CASE WHEN m = 0 THEN CAST(aggravated_assault AS DOUBLE) ELSE CAST(aggravated_assault AS DOUBLE) / m END AS aggravated_assault,
       CASE WHEN m = 0 THEN CAST(property_crime AS DOUBLE) ELSE CAST(property_crime AS DOUBLE) / m END AS property_crime,
       CASE WHEN m = 0 THEN CAST(burglary AS DOUBLE) ELSE CAST(burglary AS DOUBLE) / m END AS burglary,
       CASE WHEN m = 0 THEN CAST(larceny AS DOUBLE) ELSE CAST(larceny AS DOUBLE) / m END AS larceny,
       CASE WHEN m = 0 THEN CAST(motor_vehicle_theft AS DOUBLE) ELSE CAST(motor_vehicle_theft AS DOUBLE) / m END AS motor_vehicle_theft,
       CASE WHEN m = 0 THEN CAST(rape_final AS DOUBLE) ELSE CAST(rape_final AS DOUBLE) / m END AS rape_final
FROM (SELECT *, greatest(abs(CAST(population AS DOUBLE)), abs(CAST(violent_crime AS DOUBLE)), abs(CAST(homicide AS DOUBLE)), abs(CAST(robbery AS DOUBLE)), abs(CAST(aggravated_assault AS DOUBLE)), abs(CAST(property_crime AS DOUBLE)), abs(CAST(burglary AS DOUBLE)), abs(CAST(larceny AS DOUBLE)), abs(CAST(motor_vehicle_theft AS DOUBLE)), abs(CAST(rape_final AS DOUBLE))) AS m FROM prepared)
