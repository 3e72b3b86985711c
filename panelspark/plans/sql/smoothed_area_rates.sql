SELECT year, area_code, measure, population, rate,
  CASE WHEN m = 0 THEN 0 ELSE m + (rate - m) * v / (v + m / population) END AS smoothed_rate
FROM (
  SELECT *, greatest(sum(population * (rate - m) ^ 2) OVER w / sum(population) OVER w - m / avg(population) OVER w, 0) AS v
  FROM (
    SELECT *, sum(population * rate) OVER (PARTITION BY year, measure) / sum(population) OVER (PARTITION BY year, measure) AS m
    FROM (SELECT year, area_code, population, violent_crime, homicide, robbery, aggravated_assault, property_crime, burglary, larceny, motor_vehicle_theft, rape_final FROM rates WHERE area_code <> 'TOTAL')
         UNPIVOT (rate FOR measure IN (violent_crime, homicide, robbery, aggravated_assault, property_crime, burglary, larceny, motor_vehicle_theft, rape_final))
  )
  WINDOW w AS (PARTITION BY year, measure)
)
