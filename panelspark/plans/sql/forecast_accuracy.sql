WITH r AS (SELECT area_code, measure, year, value FROM rates_long WHERE value IS NOT NULL),
past AS (
  SELECT t.area_code, t.measure, t.year, any_value(t.value) AS value,
         avg(p.value) AS mean_y, avg(p.year) AS mean_x, regr_slope(p.value, p.year - 2000.0) AS slope
  FROM r t JOIN r p ON p.area_code = t.area_code AND p.measure = t.measure AND p.year <= t.year
  GROUP BY t.area_code, t.measure, t.year HAVING count(*) >= 10
)
SELECT s.measure, CAST(f.year - s.year AS INTEGER) AS horizon, count(*) AS n_forecasts,
       avg(abs(s.mean_y + s.slope * (f.year - s.mean_x) - f.value)) AS trend_error, avg(abs(s.value - f.value)) AS no_change_error
FROM past s JOIN r f ON f.area_code = s.area_code AND f.measure = s.measure AND f.year BETWEEN s.year + 1 AND s.year + 10
GROUP BY s.measure, f.year - s.year
