SELECT area_code, CAST(min(year) AS INTEGER) AS first_year, arg_min(population, year) AS first_population,
       CAST(max(year) AS INTEGER) AS last_year, arg_max(population, year) AS last_population,
       CAST(arg_max(population, year) AS DOUBLE) / nullif(CAST(arg_min(population, year) AS DOUBLE), 0) AS growth
FROM area_prepared GROUP BY area_code
