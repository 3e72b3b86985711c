SELECT year, area_code, [violent_crime, homicide, robbery, aggravated_assault, property_crime, burglary, larceny, motor_vehicle_theft, rape_final] AS features FROM rates
