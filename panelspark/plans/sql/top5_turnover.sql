WITH t AS (
  SELECT year, measure, area_code, rk FROM (
    SELECT *, row_number() OVER (PARTITION BY year, measure ORDER BY value DESC, area_code) AS rk FROM (
      SELECT * FROM (SELECT year, area_code, violent_crime, property_crime, burglary, larceny FROM area_rates WHERE year IN (1990, 2020)) UNPIVOT (value FOR measure IN (violent_crime, property_crime, burglary, larceny)))
    WHERE value IS NOT NULL) WHERE rk <= 5
)
SELECT measure, area_code, CAST(max(rk) FILTER (WHERE year = 1990) AS INTEGER) AS rank_start,
       CAST(max(rk) FILTER (WHERE year = 2020) AS INTEGER) AS rank_end,
       CASE WHEN max(rk) FILTER (WHERE year = 1990) IS NOT NULL AND max(rk) FILTER (WHERE year = 2020) IS NOT NULL THEN 'stayed'
            WHEN max(rk) FILTER (WHERE year = 2020) IS NOT NULL THEN 'entered' ELSE 'left' END AS status
FROM t GROUP BY measure, area_code
