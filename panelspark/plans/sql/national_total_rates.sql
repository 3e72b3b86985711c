SELECT year, population, violent_crime, homicide, robbery, aggravated_assault, property_crime, burglary, larceny, motor_vehicle_theft, rape_final FROM rates WHERE area_code = 'TOTAL'
