SELECT area_code, measure, mean_rate, CAST(row_number() OVER (PARTITION BY area_code ORDER BY mean_rate DESC, measure) AS INTEGER) AS rank
FROM (SELECT area_code, measure, avg(value) AS mean_rate FROM (SELECT year, area_code, measure, value FROM (
    SELECT * FROM (SELECT year, area_code, violent_crime, homicide, robbery, aggravated_assault, property_crime, burglary, larceny, motor_vehicle_theft, rape_final FROM rates) UNPIVOT (value FOR measure IN (violent_crime, homicide, robbery, aggravated_assault, property_crime, burglary, larceny, motor_vehicle_theft, rape_final)))) WHERE value IS NOT NULL GROUP BY area_code, measure)
