SELECT area_code, measure, count(*) AS n_years, CAST(min(year) AS INTEGER) AS first_year, arg_min(value, year) AS first_rate,
       CAST(max(year) AS INTEGER) AS last_year, arg_max(value, year) AS last_rate, arg_max(value, year) - arg_min(value, year) AS change,
       CASE WHEN count(*) >= 2 THEN regr_slope(value, CAST(year AS DOUBLE)) END AS slope
FROM (SELECT year, area_code, measure, value FROM (SELECT * FROM (SELECT year, area_code, violent_crime, homicide, robbery, aggravated_assault, property_crime, burglary, larceny, motor_vehicle_theft, rape_final FROM rates WHERE area_code = 'TOTAL') UNPIVOT (value FOR measure IN (violent_crime, homicide, robbery, aggravated_assault, property_crime, burglary, larceny, motor_vehicle_theft, rape_final)))) WHERE value IS NOT NULL GROUP BY area_code, measure
