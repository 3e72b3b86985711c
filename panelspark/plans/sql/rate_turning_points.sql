WITH series AS (
  SELECT area_code, measure, CAST(year AS DOUBLE) AS x, value AS y
  FROM (SELECT year, area_code, violent_crime, homicide, robbery, aggravated_assault, property_crime, burglary, larceny,
               motor_vehicle_theft, rape_final FROM rates)
       UNPIVOT (value FOR measure IN (violent_crime, homicide, robbery, aggravated_assault, property_crime, burglary, larceny,
                                      motor_vehicle_theft, rape_final))
),
single AS (
  SELECT area_code, measure, count(*) AS n, min(y) = max(y) AS flat, avg(x) AS mx, avg(y) AS my, regr_slope(y, x) AS slope,
         regr_syy(y, x) - CASE WHEN regr_sxx(y, x) > 0 THEN regr_sxy(y, x) ^ 2 / regr_sxx(y, x) ELSE 0 END AS error
  FROM series GROUP BY area_code, measure HAVING count(*) >= 10
),
rest AS (  -- without the single line, which changes no error
  SELECT area_code, measure, x, y - my - slope * (x - mx) AS r FROM series JOIN single USING (area_code, measure)
),
splits AS (
  SELECT a.area_code, a.measure, a.x AS split,
         regr_slope(b.r, b.x) FILTER (b.x <= a.x) AS before, regr_slope(b.r, b.x) FILTER (b.x > a.x) AS after,
         regr_syy(b.r, b.x) FILTER (b.x <= a.x) - regr_sxy(b.r, b.x) FILTER (b.x <= a.x) ^ 2 / nullif(regr_sxx(b.r, b.x) FILTER (b.x <= a.x), 0)
         + regr_syy(b.r, b.x) FILTER (b.x > a.x) - regr_sxy(b.r, b.x) FILTER (b.x > a.x) ^ 2 / nullif(regr_sxx(b.r, b.x) FILTER (b.x > a.x), 0) AS error
  FROM rest a JOIN rest b USING (area_code, measure)
  GROUP BY a.area_code, a.measure, a.x
  HAVING count(*) FILTER (b.x <= a.x) >= 5 AND count(*) FILTER (b.x > a.x) >= 5
),
least AS (SELECT area_code, measure, min(error) AS error FROM splits GROUP BY area_code, measure),
best AS (
  SELECT s.area_code, s.measure, min(s.split) AS split
  FROM splits s JOIN least l USING (area_code, measure) JOIN single o USING (area_code, measure)
  WHERE s.error <= l.error + 1e-9 * o.error OR o.flat GROUP BY s.area_code, s.measure
)
SELECT o.area_code, o.measure, o.n AS n_years, CASE WHEN NOT o.flat THEN CAST(s.split AS INTEGER) END AS turning_year,
       CASE WHEN NOT o.flat THEN o.slope + s.before END AS slope_before, CASE WHEN NOT o.flat THEN o.slope + s.after END AS slope_after,
       CASE WHEN NOT o.flat THEN s.error / o.error END AS error_ratio
FROM single o JOIN best b USING (area_code, measure) JOIN splits s ON s.area_code = b.area_code AND s.measure = b.measure AND s.split = b.split
