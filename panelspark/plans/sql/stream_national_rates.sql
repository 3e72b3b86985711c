SELECT year, count(*) AS n_areas, CAST(sum(population) AS BIGINT) AS population,
       CAST(sum(violent_crime) AS BIGINT) AS violent_crime, CAST(sum(property_crime) AS BIGINT) AS property_crime,
       sum(violent_crime) / nullif(CAST(sum(population) AS DOUBLE), 0) AS violent_rate,
       sum(property_crime) / nullif(CAST(sum(population) AS DOUBLE), 0) AS property_rate
FROM clean WHERE area_code <> 'TOTAL' GROUP BY year
