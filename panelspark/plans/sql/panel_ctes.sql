-- Shared stages of the crime panel, written for DuckDB over the landed tables.
labelled AS (
  SELECT * REPLACE (coalesce(state_abbr, 'TOTAL') AS state_abbr,
                    coalesce(area_code, 'TOTAL') AS area_code,
                    coalesce(area_name, 'TOTAL') AS area_name)
  FROM crime_estimates WHERE year IS NOT NULL
),
clean AS (
  SELECT year, state_abbr, area_code, area_name, population, violent_crime, homicide, robbery,
         aggravated_assault, property_crime, burglary, larceny, motor_vehicle_theft,
         rape_legacy, rape_revised
  FROM (SELECT *, row_number() OVER (PARTITION BY year, area_code
                                     ORDER BY loaded_at DESC, report_id DESC) AS rn
        FROM labelled)
  WHERE rn = 1 AND population IS NOT NULL AND violent_crime IS NOT NULL AND homicide IS NOT NULL
    AND robbery IS NOT NULL AND aggravated_assault IS NOT NULL AND property_crime IS NOT NULL
    AND burglary IS NOT NULL AND larceny IS NOT NULL AND motor_vehicle_theft IS NOT NULL
),
overlap_factors AS (
  SELECT area_code, CAST(sum(rape_legacy) AS BIGINT) AS rl, CAST(sum(rape_revised) AS BIGINT) AS rr,
         CAST(sum(rape_revised) AS DOUBLE) / nullif(CAST(sum(rape_legacy) AS DOUBLE), 0) AS factor
  FROM clean WHERE rape_legacy IS NOT NULL AND rape_revised IS NOT NULL GROUP BY area_code
),
prepared AS (
  SELECT c.year, c.state_abbr, c.area_code, c.area_name, c.population, c.violent_crime, c.homicide,
         c.robbery, c.aggravated_assault, c.property_crime, c.burglary, c.larceny, c.motor_vehicle_theft,
         CASE WHEN c.rape_revised IS NOT NULL THEN CAST(c.rape_revised AS DOUBLE)
              ELSE CAST(c.rape_legacy AS DOUBLE) * f.factor END AS rape_final
  FROM clean c LEFT JOIN overlap_factors f USING (area_code)
),
area_prepared AS (SELECT * FROM prepared WHERE area_code <> 'TOTAL'),
rates AS (
  SELECT year, area_code, area_name, population,
         violent_crime / nullif(CAST(population AS DOUBLE), 0) AS violent_crime,
         homicide / nullif(CAST(population AS DOUBLE), 0) AS homicide,
         robbery / nullif(CAST(population AS DOUBLE), 0) AS robbery,
         aggravated_assault / nullif(CAST(population AS DOUBLE), 0) AS aggravated_assault,
         property_crime / nullif(CAST(population AS DOUBLE), 0) AS property_crime,
         burglary / nullif(CAST(population AS DOUBLE), 0) AS burglary,
         larceny / nullif(CAST(population AS DOUBLE), 0) AS larceny,
         motor_vehicle_theft / nullif(CAST(population AS DOUBLE), 0) AS motor_vehicle_theft,
         rape_final / nullif(CAST(population AS DOUBLE), 0) AS rape_final
  FROM prepared
),
area_rates AS (SELECT * FROM rates WHERE area_code <> 'TOTAL'),
rates_long AS (
  SELECT year, area_code, measure, value FROM (
    SELECT * FROM (SELECT year, area_code, violent_crime, homicide, robbery, aggravated_assault,
                                  property_crime, burglary, larceny, motor_vehicle_theft, rape_final
                           FROM area_rates) UNPIVOT INCLUDE NULLS (value FOR measure IN (violent_crime, homicide, robbery, aggravated_assault, property_crime, burglary, larceny, motor_vehicle_theft, rape_final)))
),
values_long AS (
  SELECT year, area_code, measure, value FROM (
    SELECT * FROM (SELECT year, area_code, CAST(population AS DOUBLE) AS population,
                                  CAST(violent_crime AS DOUBLE) AS violent_crime, CAST(homicide AS DOUBLE) AS homicide,
                                  CAST(robbery AS DOUBLE) AS robbery, CAST(aggravated_assault AS DOUBLE) AS aggravated_assault,
                                  CAST(property_crime AS DOUBLE) AS property_crime, CAST(burglary AS DOUBLE) AS burglary,
                                  CAST(larceny AS DOUBLE) AS larceny, CAST(motor_vehicle_theft AS DOUBLE) AS motor_vehicle_theft,
                                  rape_final
                           FROM area_prepared) UNPIVOT INCLUDE NULLS (value FOR measure IN (population, violent_crime, homicide, robbery, aggravated_assault, property_crime, burglary, larceny, motor_vehicle_theft, rape_final)))
),
state_rollup AS (
  SELECT year, state_abbr, count(*) AS n_areas, CAST(sum(population) AS BIGINT) AS population,
         CAST(sum(violent_crime) AS BIGINT) AS violent_crime, CAST(sum(homicide) AS BIGINT) AS homicide,
         CAST(sum(robbery) AS BIGINT) AS robbery, CAST(sum(aggravated_assault) AS BIGINT) AS aggravated_assault,
         CAST(sum(property_crime) AS BIGINT) AS property_crime, CAST(sum(burglary) AS BIGINT) AS burglary,
         CAST(sum(larceny) AS BIGINT) AS larceny, CAST(sum(motor_vehicle_theft) AS BIGINT) AS motor_vehicle_theft,
         sum(rape_final) AS rape_final
  FROM area_prepared WHERE state_abbr <> 'TOTAL' GROUP BY year, state_abbr
),
state_rates AS (
  SELECT year, state_abbr, population,
         violent_crime / nullif(CAST(population AS DOUBLE), 0) AS violent_crime,
         homicide / nullif(CAST(population AS DOUBLE), 0) AS homicide,
         robbery / nullif(CAST(population AS DOUBLE), 0) AS robbery,
         aggravated_assault / nullif(CAST(population AS DOUBLE), 0) AS aggravated_assault,
         property_crime / nullif(CAST(population AS DOUBLE), 0) AS property_crime,
         burglary / nullif(CAST(population AS DOUBLE), 0) AS burglary,
         larceny / nullif(CAST(population AS DOUBLE), 0) AS larceny,
         motor_vehicle_theft / nullif(CAST(population AS DOUBLE), 0) AS motor_vehicle_theft,
         rape_final / nullif(CAST(population AS DOUBLE), 0) AS rape_final
  FROM state_rollup
)
