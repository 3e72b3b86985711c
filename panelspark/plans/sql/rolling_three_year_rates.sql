SELECT year, area_code, measure,
       avg(value) OVER w AS avg_rate, CAST(count(value) OVER w AS INTEGER) AS n_used
FROM rates_long WINDOW w AS (PARTITION BY area_code, measure ORDER BY year RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
