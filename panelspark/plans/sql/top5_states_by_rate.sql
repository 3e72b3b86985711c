SELECT year, measure, CAST(rk AS INTEGER) AS rank, state_abbr, rate FROM (
  SELECT *, row_number() OVER (PARTITION BY year, measure ORDER BY rate DESC, state_abbr) AS rk FROM (
    SELECT * FROM (SELECT year, state_abbr, violent_crime, homicide, robbery, aggravated_assault, property_crime, burglary, larceny, motor_vehicle_theft, rape_final FROM state_rates) UNPIVOT (rate FOR measure IN (violent_crime, homicide, robbery, aggravated_assault, property_crime, burglary, larceny, motor_vehicle_theft, rape_final)))
  WHERE rate IS NOT NULL) WHERE rk <= 5
