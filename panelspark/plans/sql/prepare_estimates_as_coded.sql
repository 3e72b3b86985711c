WITH filled AS (
  SELECT * REPLACE (coalesce(rape_legacy, 0) AS rape_legacy, coalesce(rape_revised, 0) AS rape_revised) FROM clean
), f AS (
  SELECT area_code, CAST(sum(rape_revised) AS DOUBLE) / nullif(CAST(sum(rape_legacy) AS DOUBLE), 0) AS factor
  FROM filled GROUP BY area_code
)
SELECT c.year, c.state_abbr, c.area_code, c.area_name, c.population, c.violent_crime, c.homicide, c.robbery,
       c.aggravated_assault, c.property_crime, c.burglary, c.larceny, c.motor_vehicle_theft,
       CASE WHEN c.rape_revised = 0 THEN CAST(c.rape_legacy AS DOUBLE) * f.factor
            ELSE CAST(c.rape_revised AS DOUBLE) END AS rape_final
FROM filled c JOIN f USING (area_code)
