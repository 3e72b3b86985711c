WITH r AS (
  SELECT year, area_code,
         violent_crime / CAST(population AS DOUBLE) AS violent_crime,
         property_crime / CAST(population AS DOUBLE) AS property_crime
  FROM clean WHERE area_code <> 'TOTAL' AND population > 0
)
SELECT year, measure, CAST(rk AS INTEGER) AS rank, area_code, rate FROM (
  SELECT *, row_number() OVER (PARTITION BY year, measure ORDER BY rate DESC, area_code) AS rk
  FROM r UNPIVOT (rate FOR measure IN (violent_crime, property_crime))
) WHERE rk <= 5
