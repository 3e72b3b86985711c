SELECT area_code, CAST(floor(year / 10) * 10 AS INTEGER) AS decade, measure, avg(value) AS mean_rate, count(*) AS n_years
FROM rates_long WHERE value IS NOT NULL GROUP BY area_code, floor(year / 10), measure
