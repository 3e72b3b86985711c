SELECT area_code, count(*) AS n_years, CAST(sum(population) AS BIGINT) AS population, CAST(sum(violent_crime) AS BIGINT) AS violent_crime, CAST(sum(homicide) AS BIGINT) AS homicide, CAST(sum(robbery) AS BIGINT) AS robbery, CAST(sum(aggravated_assault) AS BIGINT) AS aggravated_assault, CAST(sum(property_crime) AS BIGINT) AS property_crime, CAST(sum(burglary) AS BIGINT) AS burglary, CAST(sum(larceny) AS BIGINT) AS larceny, CAST(sum(motor_vehicle_theft) AS BIGINT) AS motor_vehicle_theft, sum(rape_final) AS rape_final FROM prepared GROUP BY area_code
