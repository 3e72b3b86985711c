WITH l AS (
  SELECT year, area_code, band, measure, rate FROM (
    SELECT year, area_code, CAST(floor(log10(CAST(population AS DOUBLE))) AS INTEGER) AS band, violent_crime, homicide, robbery, aggravated_assault, property_crime, burglary, larceny, motor_vehicle_theft, rape_final
    FROM area_rates WHERE population > 0
  ) UNPIVOT (rate FOR measure IN (violent_crime, homicide, robbery, aggravated_assault, property_crime, burglary, larceny, motor_vehicle_theft, rape_final))
),
z AS (
  SELECT *, CASE WHEN count(*) OVER g >= 2 AND stddev_samp(rate) OVER g > 0
                 THEN (rate - avg(rate) OVER g) / stddev_samp(rate) OVER g END AS zscore
  FROM l WINDOW g AS (PARTITION BY year, measure, band)
)
SELECT year, area_code, measure, band, rate, zscore FROM z WHERE abs(zscore) >= 3
