WITH c AS (
  SELECT year, area_code, measure, value AS cnt FROM (
    SELECT * FROM (SELECT year, area_code, CAST(violent_crime AS DOUBLE) AS violent_crime, CAST(property_crime AS DOUBLE) AS property_crime, CAST(burglary AS DOUBLE) AS burglary, CAST(larceny AS DOUBLE) AS larceny FROM area_prepared WHERE year IN (1980, 1990, 2000, 2010, 2020)) UNPIVOT INCLUDE NULLS (value FOR measure IN (violent_crime, property_crime, burglary, larceny)))
), r AS (
  SELECT year, area_code, measure, value AS rate FROM (
    SELECT * FROM (SELECT year, area_code, violent_crime, property_crime, burglary, larceny FROM area_rates WHERE year IN (1980, 1990, 2000, 2010, 2020)) UNPIVOT INCLUDE NULLS (value FOR measure IN (violent_crime, property_crime, burglary, larceny)))
), j AS (SELECT * FROM c JOIN r USING (year, area_code, measure)),
ranked AS (
  SELECT year, measure, area_code,
    CASE WHEN cnt IS NOT NULL THEN row_number() OVER (PARTITION BY year, measure ORDER BY cnt DESC NULLS LAST, area_code) END AS count_rank,
    CASE WHEN rate IS NOT NULL THEN row_number() OVER (PARTITION BY year, measure ORDER BY rate DESC NULLS LAST, area_code) END AS rate_rank
  FROM j)
SELECT year, measure, area_code, CAST(count_rank AS INTEGER) AS count_rank, CAST(rate_rank AS INTEGER) AS rate_rank
FROM ranked WHERE count_rank <= 5 OR rate_rank <= 5
