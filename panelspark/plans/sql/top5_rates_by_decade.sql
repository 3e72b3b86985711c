SELECT year, measure, CAST(rk AS INTEGER) AS rank, area_code, area_name, value FROM (
  SELECT *, row_number() OVER (PARTITION BY year, measure ORDER BY value DESC, area_code) AS rk FROM (
    SELECT * FROM (SELECT year, area_code, area_name, violent_crime, property_crime, burglary, larceny FROM area_rates WHERE year IN (1980, 1990, 2000, 2010, 2020)) UNPIVOT (value FOR measure IN (violent_crime, property_crime, burglary, larceny)))
  WHERE value IS NOT NULL) WHERE rk <= 5
