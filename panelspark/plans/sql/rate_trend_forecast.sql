SELECT area_code, measure, count(*) AS n_years,
       CASE WHEN count(*) >= 2 THEN regr_intercept(value, CAST(year AS DOUBLE)) + regr_slope(value, CAST(year AS DOUBLE)) * 2021 END AS forecast_2021
FROM rates_long WHERE value IS NOT NULL GROUP BY area_code, measure
