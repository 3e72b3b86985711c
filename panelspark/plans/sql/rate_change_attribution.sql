SELECT year, measure, state_abbr, national_change, contribution,
  CASE WHEN p > 0 AND p0 > 0 THEN (p / np - p0 / np0) * (c / p + c0 / p0) / 2 ELSE contribution END AS population_effect,
  CASE WHEN p > 0 AND p0 > 0 THEN (c / p - c0 / p0) * (p / np + p0 / np0) / 2 ELSE 0 END AS rate_effect
FROM (
  WITH s AS (
    SELECT year, measure, state_abbr, sum(value) AS c, CAST(sum(population) AS DOUBLE) AS p
    FROM (SELECT year, state_abbr, population, CAST(violent_crime AS DOUBLE) AS violent_crime, CAST(homicide AS DOUBLE) AS homicide, CAST(robbery AS DOUBLE) AS robbery, CAST(aggravated_assault AS DOUBLE) AS aggravated_assault, CAST(property_crime AS DOUBLE) AS property_crime, CAST(burglary AS DOUBLE) AS burglary, CAST(larceny AS DOUBLE) AS larceny, CAST(motor_vehicle_theft AS DOUBLE) AS motor_vehicle_theft, CAST(rape_final AS DOUBLE) AS rape_final FROM area_prepared WHERE state_abbr <> 'TOTAL')
         UNPIVOT (value FOR measure IN (violent_crime, homicide, robbery, aggravated_assault, property_crime, burglary, larceny, motor_vehicle_theft, rape_final))
    GROUP BY ALL
  ),
  n AS (SELECT year, measure, sum(c) AS nc, sum(p) AS np FROM s GROUP BY ALL),
  pairs AS (
    SELECT a.year, a.measure, a.nc, a.np, b.nc AS nc0, b.np AS np0
    FROM n a JOIN n b ON b.year = a.year - 1 AND b.measure = a.measure WHERE a.np > 0 AND b.np > 0
  )
  SELECT t.year, t.measure, k.state_abbr, coalesce(x.c, 0) AS c, coalesce(x.p, 0) AS p, coalesce(y.c, 0) AS c0, coalesce(y.p, 0) AS p0,
         np, np0, nc / np - nc0 / np0 AS national_change, coalesce(x.c, 0) / np - coalesce(y.c, 0) / np0 AS contribution
  FROM pairs t CROSS JOIN (SELECT DISTINCT state_abbr FROM s) k
  LEFT JOIN s x ON x.year = t.year AND x.measure = t.measure AND x.state_abbr = k.state_abbr
  LEFT JOIN s y ON y.year = t.year - 1 AND y.measure = t.measure AND y.state_abbr = k.state_abbr
  WHERE x.c IS NOT NULL OR y.c IS NOT NULL
)
