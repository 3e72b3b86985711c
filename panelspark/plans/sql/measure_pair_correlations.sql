SELECT 'violent_crime' AS source, 'violent_crime' AS destination, count(*) FILTER (WHERE violent_crime IS NOT NULL AND violent_crime IS NOT NULL) AS n, CASE WHEN (CASE WHEN regr_sxx(violent_crime, violent_crime) * regr_syy(violent_crime, violent_crime) = 0 OR regr_count(violent_crime, violent_crime) < 2 THEN NULL ELSE regr_sxy(violent_crime, violent_crime) / sqrt(regr_sxx(violent_crime, violent_crime) * regr_syy(violent_crime, violent_crime)) END) IS NOT NULL THEN 1.0 END AS correlation FROM area_rates
UNION ALL
SELECT 'violent_crime' AS source, 'homicide' AS destination, count(*) FILTER (WHERE violent_crime IS NOT NULL AND homicide IS NOT NULL) AS n, (CASE WHEN regr_sxx(homicide, violent_crime) * regr_syy(homicide, violent_crime) = 0 OR regr_count(homicide, violent_crime) < 2 THEN NULL ELSE regr_sxy(homicide, violent_crime) / sqrt(regr_sxx(homicide, violent_crime) * regr_syy(homicide, violent_crime)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'violent_crime' AS source, 'robbery' AS destination, count(*) FILTER (WHERE violent_crime IS NOT NULL AND robbery IS NOT NULL) AS n, (CASE WHEN regr_sxx(robbery, violent_crime) * regr_syy(robbery, violent_crime) = 0 OR regr_count(robbery, violent_crime) < 2 THEN NULL ELSE regr_sxy(robbery, violent_crime) / sqrt(regr_sxx(robbery, violent_crime) * regr_syy(robbery, violent_crime)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'violent_crime' AS source, 'aggravated_assault' AS destination, count(*) FILTER (WHERE violent_crime IS NOT NULL AND aggravated_assault IS NOT NULL) AS n, (CASE WHEN regr_sxx(aggravated_assault, violent_crime) * regr_syy(aggravated_assault, violent_crime) = 0 OR regr_count(aggravated_assault, violent_crime) < 2 THEN NULL ELSE regr_sxy(aggravated_assault, violent_crime) / sqrt(regr_sxx(aggravated_assault, violent_crime) * regr_syy(aggravated_assault, violent_crime)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'violent_crime' AS source, 'property_crime' AS destination, count(*) FILTER (WHERE violent_crime IS NOT NULL AND property_crime IS NOT NULL) AS n, (CASE WHEN regr_sxx(property_crime, violent_crime) * regr_syy(property_crime, violent_crime) = 0 OR regr_count(property_crime, violent_crime) < 2 THEN NULL ELSE regr_sxy(property_crime, violent_crime) / sqrt(regr_sxx(property_crime, violent_crime) * regr_syy(property_crime, violent_crime)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'violent_crime' AS source, 'burglary' AS destination, count(*) FILTER (WHERE violent_crime IS NOT NULL AND burglary IS NOT NULL) AS n, (CASE WHEN regr_sxx(burglary, violent_crime) * regr_syy(burglary, violent_crime) = 0 OR regr_count(burglary, violent_crime) < 2 THEN NULL ELSE regr_sxy(burglary, violent_crime) / sqrt(regr_sxx(burglary, violent_crime) * regr_syy(burglary, violent_crime)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'violent_crime' AS source, 'larceny' AS destination, count(*) FILTER (WHERE violent_crime IS NOT NULL AND larceny IS NOT NULL) AS n, (CASE WHEN regr_sxx(larceny, violent_crime) * regr_syy(larceny, violent_crime) = 0 OR regr_count(larceny, violent_crime) < 2 THEN NULL ELSE regr_sxy(larceny, violent_crime) / sqrt(regr_sxx(larceny, violent_crime) * regr_syy(larceny, violent_crime)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'violent_crime' AS source, 'motor_vehicle_theft' AS destination, count(*) FILTER (WHERE violent_crime IS NOT NULL AND motor_vehicle_theft IS NOT NULL) AS n, (CASE WHEN regr_sxx(motor_vehicle_theft, violent_crime) * regr_syy(motor_vehicle_theft, violent_crime) = 0 OR regr_count(motor_vehicle_theft, violent_crime) < 2 THEN NULL ELSE regr_sxy(motor_vehicle_theft, violent_crime) / sqrt(regr_sxx(motor_vehicle_theft, violent_crime) * regr_syy(motor_vehicle_theft, violent_crime)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'violent_crime' AS source, 'rape_final' AS destination, count(*) FILTER (WHERE violent_crime IS NOT NULL AND rape_final IS NOT NULL) AS n, (CASE WHEN regr_sxx(rape_final, violent_crime) * regr_syy(rape_final, violent_crime) = 0 OR regr_count(rape_final, violent_crime) < 2 THEN NULL ELSE regr_sxy(rape_final, violent_crime) / sqrt(regr_sxx(rape_final, violent_crime) * regr_syy(rape_final, violent_crime)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'homicide' AS source, 'violent_crime' AS destination, count(*) FILTER (WHERE homicide IS NOT NULL AND violent_crime IS NOT NULL) AS n, (CASE WHEN regr_sxx(violent_crime, homicide) * regr_syy(violent_crime, homicide) = 0 OR regr_count(violent_crime, homicide) < 2 THEN NULL ELSE regr_sxy(violent_crime, homicide) / sqrt(regr_sxx(violent_crime, homicide) * regr_syy(violent_crime, homicide)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'homicide' AS source, 'homicide' AS destination, count(*) FILTER (WHERE homicide IS NOT NULL AND homicide IS NOT NULL) AS n, CASE WHEN (CASE WHEN regr_sxx(homicide, homicide) * regr_syy(homicide, homicide) = 0 OR regr_count(homicide, homicide) < 2 THEN NULL ELSE regr_sxy(homicide, homicide) / sqrt(regr_sxx(homicide, homicide) * regr_syy(homicide, homicide)) END) IS NOT NULL THEN 1.0 END AS correlation FROM area_rates
UNION ALL
SELECT 'homicide' AS source, 'robbery' AS destination, count(*) FILTER (WHERE homicide IS NOT NULL AND robbery IS NOT NULL) AS n, (CASE WHEN regr_sxx(robbery, homicide) * regr_syy(robbery, homicide) = 0 OR regr_count(robbery, homicide) < 2 THEN NULL ELSE regr_sxy(robbery, homicide) / sqrt(regr_sxx(robbery, homicide) * regr_syy(robbery, homicide)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'homicide' AS source, 'aggravated_assault' AS destination, count(*) FILTER (WHERE homicide IS NOT NULL AND aggravated_assault IS NOT NULL) AS n, (CASE WHEN regr_sxx(aggravated_assault, homicide) * regr_syy(aggravated_assault, homicide) = 0 OR regr_count(aggravated_assault, homicide) < 2 THEN NULL ELSE regr_sxy(aggravated_assault, homicide) / sqrt(regr_sxx(aggravated_assault, homicide) * regr_syy(aggravated_assault, homicide)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'homicide' AS source, 'property_crime' AS destination, count(*) FILTER (WHERE homicide IS NOT NULL AND property_crime IS NOT NULL) AS n, (CASE WHEN regr_sxx(property_crime, homicide) * regr_syy(property_crime, homicide) = 0 OR regr_count(property_crime, homicide) < 2 THEN NULL ELSE regr_sxy(property_crime, homicide) / sqrt(regr_sxx(property_crime, homicide) * regr_syy(property_crime, homicide)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'homicide' AS source, 'burglary' AS destination, count(*) FILTER (WHERE homicide IS NOT NULL AND burglary IS NOT NULL) AS n, (CASE WHEN regr_sxx(burglary, homicide) * regr_syy(burglary, homicide) = 0 OR regr_count(burglary, homicide) < 2 THEN NULL ELSE regr_sxy(burglary, homicide) / sqrt(regr_sxx(burglary, homicide) * regr_syy(burglary, homicide)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'homicide' AS source, 'larceny' AS destination, count(*) FILTER (WHERE homicide IS NOT NULL AND larceny IS NOT NULL) AS n, (CASE WHEN regr_sxx(larceny, homicide) * regr_syy(larceny, homicide) = 0 OR regr_count(larceny, homicide) < 2 THEN NULL ELSE regr_sxy(larceny, homicide) / sqrt(regr_sxx(larceny, homicide) * regr_syy(larceny, homicide)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'homicide' AS source, 'motor_vehicle_theft' AS destination, count(*) FILTER (WHERE homicide IS NOT NULL AND motor_vehicle_theft IS NOT NULL) AS n, (CASE WHEN regr_sxx(motor_vehicle_theft, homicide) * regr_syy(motor_vehicle_theft, homicide) = 0 OR regr_count(motor_vehicle_theft, homicide) < 2 THEN NULL ELSE regr_sxy(motor_vehicle_theft, homicide) / sqrt(regr_sxx(motor_vehicle_theft, homicide) * regr_syy(motor_vehicle_theft, homicide)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'homicide' AS source, 'rape_final' AS destination, count(*) FILTER (WHERE homicide IS NOT NULL AND rape_final IS NOT NULL) AS n, (CASE WHEN regr_sxx(rape_final, homicide) * regr_syy(rape_final, homicide) = 0 OR regr_count(rape_final, homicide) < 2 THEN NULL ELSE regr_sxy(rape_final, homicide) / sqrt(regr_sxx(rape_final, homicide) * regr_syy(rape_final, homicide)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'robbery' AS source, 'violent_crime' AS destination, count(*) FILTER (WHERE robbery IS NOT NULL AND violent_crime IS NOT NULL) AS n, (CASE WHEN regr_sxx(violent_crime, robbery) * regr_syy(violent_crime, robbery) = 0 OR regr_count(violent_crime, robbery) < 2 THEN NULL ELSE regr_sxy(violent_crime, robbery) / sqrt(regr_sxx(violent_crime, robbery) * regr_syy(violent_crime, robbery)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'robbery' AS source, 'homicide' AS destination, count(*) FILTER (WHERE robbery IS NOT NULL AND homicide IS NOT NULL) AS n, (CASE WHEN regr_sxx(homicide, robbery) * regr_syy(homicide, robbery) = 0 OR regr_count(homicide, robbery) < 2 THEN NULL ELSE regr_sxy(homicide, robbery) / sqrt(regr_sxx(homicide, robbery) * regr_syy(homicide, robbery)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'robbery' AS source, 'robbery' AS destination, count(*) FILTER (WHERE robbery IS NOT NULL AND robbery IS NOT NULL) AS n, CASE WHEN (CASE WHEN regr_sxx(robbery, robbery) * regr_syy(robbery, robbery) = 0 OR regr_count(robbery, robbery) < 2 THEN NULL ELSE regr_sxy(robbery, robbery) / sqrt(regr_sxx(robbery, robbery) * regr_syy(robbery, robbery)) END) IS NOT NULL THEN 1.0 END AS correlation FROM area_rates
UNION ALL
SELECT 'robbery' AS source, 'aggravated_assault' AS destination, count(*) FILTER (WHERE robbery IS NOT NULL AND aggravated_assault IS NOT NULL) AS n, (CASE WHEN regr_sxx(aggravated_assault, robbery) * regr_syy(aggravated_assault, robbery) = 0 OR regr_count(aggravated_assault, robbery) < 2 THEN NULL ELSE regr_sxy(aggravated_assault, robbery) / sqrt(regr_sxx(aggravated_assault, robbery) * regr_syy(aggravated_assault, robbery)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'robbery' AS source, 'property_crime' AS destination, count(*) FILTER (WHERE robbery IS NOT NULL AND property_crime IS NOT NULL) AS n, (CASE WHEN regr_sxx(property_crime, robbery) * regr_syy(property_crime, robbery) = 0 OR regr_count(property_crime, robbery) < 2 THEN NULL ELSE regr_sxy(property_crime, robbery) / sqrt(regr_sxx(property_crime, robbery) * regr_syy(property_crime, robbery)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'robbery' AS source, 'burglary' AS destination, count(*) FILTER (WHERE robbery IS NOT NULL AND burglary IS NOT NULL) AS n, (CASE WHEN regr_sxx(burglary, robbery) * regr_syy(burglary, robbery) = 0 OR regr_count(burglary, robbery) < 2 THEN NULL ELSE regr_sxy(burglary, robbery) / sqrt(regr_sxx(burglary, robbery) * regr_syy(burglary, robbery)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'robbery' AS source, 'larceny' AS destination, count(*) FILTER (WHERE robbery IS NOT NULL AND larceny IS NOT NULL) AS n, (CASE WHEN regr_sxx(larceny, robbery) * regr_syy(larceny, robbery) = 0 OR regr_count(larceny, robbery) < 2 THEN NULL ELSE regr_sxy(larceny, robbery) / sqrt(regr_sxx(larceny, robbery) * regr_syy(larceny, robbery)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'robbery' AS source, 'motor_vehicle_theft' AS destination, count(*) FILTER (WHERE robbery IS NOT NULL AND motor_vehicle_theft IS NOT NULL) AS n, (CASE WHEN regr_sxx(motor_vehicle_theft, robbery) * regr_syy(motor_vehicle_theft, robbery) = 0 OR regr_count(motor_vehicle_theft, robbery) < 2 THEN NULL ELSE regr_sxy(motor_vehicle_theft, robbery) / sqrt(regr_sxx(motor_vehicle_theft, robbery) * regr_syy(motor_vehicle_theft, robbery)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'robbery' AS source, 'rape_final' AS destination, count(*) FILTER (WHERE robbery IS NOT NULL AND rape_final IS NOT NULL) AS n, (CASE WHEN regr_sxx(rape_final, robbery) * regr_syy(rape_final, robbery) = 0 OR regr_count(rape_final, robbery) < 2 THEN NULL ELSE regr_sxy(rape_final, robbery) / sqrt(regr_sxx(rape_final, robbery) * regr_syy(rape_final, robbery)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'aggravated_assault' AS source, 'violent_crime' AS destination, count(*) FILTER (WHERE aggravated_assault IS NOT NULL AND violent_crime IS NOT NULL) AS n, (CASE WHEN regr_sxx(violent_crime, aggravated_assault) * regr_syy(violent_crime, aggravated_assault) = 0 OR regr_count(violent_crime, aggravated_assault) < 2 THEN NULL ELSE regr_sxy(violent_crime, aggravated_assault) / sqrt(regr_sxx(violent_crime, aggravated_assault) * regr_syy(violent_crime, aggravated_assault)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'aggravated_assault' AS source, 'homicide' AS destination, count(*) FILTER (WHERE aggravated_assault IS NOT NULL AND homicide IS NOT NULL) AS n, (CASE WHEN regr_sxx(homicide, aggravated_assault) * regr_syy(homicide, aggravated_assault) = 0 OR regr_count(homicide, aggravated_assault) < 2 THEN NULL ELSE regr_sxy(homicide, aggravated_assault) / sqrt(regr_sxx(homicide, aggravated_assault) * regr_syy(homicide, aggravated_assault)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'aggravated_assault' AS source, 'robbery' AS destination, count(*) FILTER (WHERE aggravated_assault IS NOT NULL AND robbery IS NOT NULL) AS n, (CASE WHEN regr_sxx(robbery, aggravated_assault) * regr_syy(robbery, aggravated_assault) = 0 OR regr_count(robbery, aggravated_assault) < 2 THEN NULL ELSE regr_sxy(robbery, aggravated_assault) / sqrt(regr_sxx(robbery, aggravated_assault) * regr_syy(robbery, aggravated_assault)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'aggravated_assault' AS source, 'aggravated_assault' AS destination, count(*) FILTER (WHERE aggravated_assault IS NOT NULL AND aggravated_assault IS NOT NULL) AS n, CASE WHEN (CASE WHEN regr_sxx(aggravated_assault, aggravated_assault) * regr_syy(aggravated_assault, aggravated_assault) = 0 OR regr_count(aggravated_assault, aggravated_assault) < 2 THEN NULL ELSE regr_sxy(aggravated_assault, aggravated_assault) / sqrt(regr_sxx(aggravated_assault, aggravated_assault) * regr_syy(aggravated_assault, aggravated_assault)) END) IS NOT NULL THEN 1.0 END AS correlation FROM area_rates
UNION ALL
SELECT 'aggravated_assault' AS source, 'property_crime' AS destination, count(*) FILTER (WHERE aggravated_assault IS NOT NULL AND property_crime IS NOT NULL) AS n, (CASE WHEN regr_sxx(property_crime, aggravated_assault) * regr_syy(property_crime, aggravated_assault) = 0 OR regr_count(property_crime, aggravated_assault) < 2 THEN NULL ELSE regr_sxy(property_crime, aggravated_assault) / sqrt(regr_sxx(property_crime, aggravated_assault) * regr_syy(property_crime, aggravated_assault)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'aggravated_assault' AS source, 'burglary' AS destination, count(*) FILTER (WHERE aggravated_assault IS NOT NULL AND burglary IS NOT NULL) AS n, (CASE WHEN regr_sxx(burglary, aggravated_assault) * regr_syy(burglary, aggravated_assault) = 0 OR regr_count(burglary, aggravated_assault) < 2 THEN NULL ELSE regr_sxy(burglary, aggravated_assault) / sqrt(regr_sxx(burglary, aggravated_assault) * regr_syy(burglary, aggravated_assault)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'aggravated_assault' AS source, 'larceny' AS destination, count(*) FILTER (WHERE aggravated_assault IS NOT NULL AND larceny IS NOT NULL) AS n, (CASE WHEN regr_sxx(larceny, aggravated_assault) * regr_syy(larceny, aggravated_assault) = 0 OR regr_count(larceny, aggravated_assault) < 2 THEN NULL ELSE regr_sxy(larceny, aggravated_assault) / sqrt(regr_sxx(larceny, aggravated_assault) * regr_syy(larceny, aggravated_assault)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'aggravated_assault' AS source, 'motor_vehicle_theft' AS destination, count(*) FILTER (WHERE aggravated_assault IS NOT NULL AND motor_vehicle_theft IS NOT NULL) AS n, (CASE WHEN regr_sxx(motor_vehicle_theft, aggravated_assault) * regr_syy(motor_vehicle_theft, aggravated_assault) = 0 OR regr_count(motor_vehicle_theft, aggravated_assault) < 2 THEN NULL ELSE regr_sxy(motor_vehicle_theft, aggravated_assault) / sqrt(regr_sxx(motor_vehicle_theft, aggravated_assault) * regr_syy(motor_vehicle_theft, aggravated_assault)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'aggravated_assault' AS source, 'rape_final' AS destination, count(*) FILTER (WHERE aggravated_assault IS NOT NULL AND rape_final IS NOT NULL) AS n, (CASE WHEN regr_sxx(rape_final, aggravated_assault) * regr_syy(rape_final, aggravated_assault) = 0 OR regr_count(rape_final, aggravated_assault) < 2 THEN NULL ELSE regr_sxy(rape_final, aggravated_assault) / sqrt(regr_sxx(rape_final, aggravated_assault) * regr_syy(rape_final, aggravated_assault)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'property_crime' AS source, 'violent_crime' AS destination, count(*) FILTER (WHERE property_crime IS NOT NULL AND violent_crime IS NOT NULL) AS n, (CASE WHEN regr_sxx(violent_crime, property_crime) * regr_syy(violent_crime, property_crime) = 0 OR regr_count(violent_crime, property_crime) < 2 THEN NULL ELSE regr_sxy(violent_crime, property_crime) / sqrt(regr_sxx(violent_crime, property_crime) * regr_syy(violent_crime, property_crime)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'property_crime' AS source, 'homicide' AS destination, count(*) FILTER (WHERE property_crime IS NOT NULL AND homicide IS NOT NULL) AS n, (CASE WHEN regr_sxx(homicide, property_crime) * regr_syy(homicide, property_crime) = 0 OR regr_count(homicide, property_crime) < 2 THEN NULL ELSE regr_sxy(homicide, property_crime) / sqrt(regr_sxx(homicide, property_crime) * regr_syy(homicide, property_crime)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'property_crime' AS source, 'robbery' AS destination, count(*) FILTER (WHERE property_crime IS NOT NULL AND robbery IS NOT NULL) AS n, (CASE WHEN regr_sxx(robbery, property_crime) * regr_syy(robbery, property_crime) = 0 OR regr_count(robbery, property_crime) < 2 THEN NULL ELSE regr_sxy(robbery, property_crime) / sqrt(regr_sxx(robbery, property_crime) * regr_syy(robbery, property_crime)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'property_crime' AS source, 'aggravated_assault' AS destination, count(*) FILTER (WHERE property_crime IS NOT NULL AND aggravated_assault IS NOT NULL) AS n, (CASE WHEN regr_sxx(aggravated_assault, property_crime) * regr_syy(aggravated_assault, property_crime) = 0 OR regr_count(aggravated_assault, property_crime) < 2 THEN NULL ELSE regr_sxy(aggravated_assault, property_crime) / sqrt(regr_sxx(aggravated_assault, property_crime) * regr_syy(aggravated_assault, property_crime)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'property_crime' AS source, 'property_crime' AS destination, count(*) FILTER (WHERE property_crime IS NOT NULL AND property_crime IS NOT NULL) AS n, CASE WHEN (CASE WHEN regr_sxx(property_crime, property_crime) * regr_syy(property_crime, property_crime) = 0 OR regr_count(property_crime, property_crime) < 2 THEN NULL ELSE regr_sxy(property_crime, property_crime) / sqrt(regr_sxx(property_crime, property_crime) * regr_syy(property_crime, property_crime)) END) IS NOT NULL THEN 1.0 END AS correlation FROM area_rates
UNION ALL
SELECT 'property_crime' AS source, 'burglary' AS destination, count(*) FILTER (WHERE property_crime IS NOT NULL AND burglary IS NOT NULL) AS n, (CASE WHEN regr_sxx(burglary, property_crime) * regr_syy(burglary, property_crime) = 0 OR regr_count(burglary, property_crime) < 2 THEN NULL ELSE regr_sxy(burglary, property_crime) / sqrt(regr_sxx(burglary, property_crime) * regr_syy(burglary, property_crime)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'property_crime' AS source, 'larceny' AS destination, count(*) FILTER (WHERE property_crime IS NOT NULL AND larceny IS NOT NULL) AS n, (CASE WHEN regr_sxx(larceny, property_crime) * regr_syy(larceny, property_crime) = 0 OR regr_count(larceny, property_crime) < 2 THEN NULL ELSE regr_sxy(larceny, property_crime) / sqrt(regr_sxx(larceny, property_crime) * regr_syy(larceny, property_crime)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'property_crime' AS source, 'motor_vehicle_theft' AS destination, count(*) FILTER (WHERE property_crime IS NOT NULL AND motor_vehicle_theft IS NOT NULL) AS n, (CASE WHEN regr_sxx(motor_vehicle_theft, property_crime) * regr_syy(motor_vehicle_theft, property_crime) = 0 OR regr_count(motor_vehicle_theft, property_crime) < 2 THEN NULL ELSE regr_sxy(motor_vehicle_theft, property_crime) / sqrt(regr_sxx(motor_vehicle_theft, property_crime) * regr_syy(motor_vehicle_theft, property_crime)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'property_crime' AS source, 'rape_final' AS destination, count(*) FILTER (WHERE property_crime IS NOT NULL AND rape_final IS NOT NULL) AS n, (CASE WHEN regr_sxx(rape_final, property_crime) * regr_syy(rape_final, property_crime) = 0 OR regr_count(rape_final, property_crime) < 2 THEN NULL ELSE regr_sxy(rape_final, property_crime) / sqrt(regr_sxx(rape_final, property_crime) * regr_syy(rape_final, property_crime)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'burglary' AS source, 'violent_crime' AS destination, count(*) FILTER (WHERE burglary IS NOT NULL AND violent_crime IS NOT NULL) AS n, (CASE WHEN regr_sxx(violent_crime, burglary) * regr_syy(violent_crime, burglary) = 0 OR regr_count(violent_crime, burglary) < 2 THEN NULL ELSE regr_sxy(violent_crime, burglary) / sqrt(regr_sxx(violent_crime, burglary) * regr_syy(violent_crime, burglary)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'burglary' AS source, 'homicide' AS destination, count(*) FILTER (WHERE burglary IS NOT NULL AND homicide IS NOT NULL) AS n, (CASE WHEN regr_sxx(homicide, burglary) * regr_syy(homicide, burglary) = 0 OR regr_count(homicide, burglary) < 2 THEN NULL ELSE regr_sxy(homicide, burglary) / sqrt(regr_sxx(homicide, burglary) * regr_syy(homicide, burglary)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'burglary' AS source, 'robbery' AS destination, count(*) FILTER (WHERE burglary IS NOT NULL AND robbery IS NOT NULL) AS n, (CASE WHEN regr_sxx(robbery, burglary) * regr_syy(robbery, burglary) = 0 OR regr_count(robbery, burglary) < 2 THEN NULL ELSE regr_sxy(robbery, burglary) / sqrt(regr_sxx(robbery, burglary) * regr_syy(robbery, burglary)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'burglary' AS source, 'aggravated_assault' AS destination, count(*) FILTER (WHERE burglary IS NOT NULL AND aggravated_assault IS NOT NULL) AS n, (CASE WHEN regr_sxx(aggravated_assault, burglary) * regr_syy(aggravated_assault, burglary) = 0 OR regr_count(aggravated_assault, burglary) < 2 THEN NULL ELSE regr_sxy(aggravated_assault, burglary) / sqrt(regr_sxx(aggravated_assault, burglary) * regr_syy(aggravated_assault, burglary)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'burglary' AS source, 'property_crime' AS destination, count(*) FILTER (WHERE burglary IS NOT NULL AND property_crime IS NOT NULL) AS n, (CASE WHEN regr_sxx(property_crime, burglary) * regr_syy(property_crime, burglary) = 0 OR regr_count(property_crime, burglary) < 2 THEN NULL ELSE regr_sxy(property_crime, burglary) / sqrt(regr_sxx(property_crime, burglary) * regr_syy(property_crime, burglary)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'burglary' AS source, 'burglary' AS destination, count(*) FILTER (WHERE burglary IS NOT NULL AND burglary IS NOT NULL) AS n, CASE WHEN (CASE WHEN regr_sxx(burglary, burglary) * regr_syy(burglary, burglary) = 0 OR regr_count(burglary, burglary) < 2 THEN NULL ELSE regr_sxy(burglary, burglary) / sqrt(regr_sxx(burglary, burglary) * regr_syy(burglary, burglary)) END) IS NOT NULL THEN 1.0 END AS correlation FROM area_rates
UNION ALL
SELECT 'burglary' AS source, 'larceny' AS destination, count(*) FILTER (WHERE burglary IS NOT NULL AND larceny IS NOT NULL) AS n, (CASE WHEN regr_sxx(larceny, burglary) * regr_syy(larceny, burglary) = 0 OR regr_count(larceny, burglary) < 2 THEN NULL ELSE regr_sxy(larceny, burglary) / sqrt(regr_sxx(larceny, burglary) * regr_syy(larceny, burglary)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'burglary' AS source, 'motor_vehicle_theft' AS destination, count(*) FILTER (WHERE burglary IS NOT NULL AND motor_vehicle_theft IS NOT NULL) AS n, (CASE WHEN regr_sxx(motor_vehicle_theft, burglary) * regr_syy(motor_vehicle_theft, burglary) = 0 OR regr_count(motor_vehicle_theft, burglary) < 2 THEN NULL ELSE regr_sxy(motor_vehicle_theft, burglary) / sqrt(regr_sxx(motor_vehicle_theft, burglary) * regr_syy(motor_vehicle_theft, burglary)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'burglary' AS source, 'rape_final' AS destination, count(*) FILTER (WHERE burglary IS NOT NULL AND rape_final IS NOT NULL) AS n, (CASE WHEN regr_sxx(rape_final, burglary) * regr_syy(rape_final, burglary) = 0 OR regr_count(rape_final, burglary) < 2 THEN NULL ELSE regr_sxy(rape_final, burglary) / sqrt(regr_sxx(rape_final, burglary) * regr_syy(rape_final, burglary)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'larceny' AS source, 'violent_crime' AS destination, count(*) FILTER (WHERE larceny IS NOT NULL AND violent_crime IS NOT NULL) AS n, (CASE WHEN regr_sxx(violent_crime, larceny) * regr_syy(violent_crime, larceny) = 0 OR regr_count(violent_crime, larceny) < 2 THEN NULL ELSE regr_sxy(violent_crime, larceny) / sqrt(regr_sxx(violent_crime, larceny) * regr_syy(violent_crime, larceny)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'larceny' AS source, 'homicide' AS destination, count(*) FILTER (WHERE larceny IS NOT NULL AND homicide IS NOT NULL) AS n, (CASE WHEN regr_sxx(homicide, larceny) * regr_syy(homicide, larceny) = 0 OR regr_count(homicide, larceny) < 2 THEN NULL ELSE regr_sxy(homicide, larceny) / sqrt(regr_sxx(homicide, larceny) * regr_syy(homicide, larceny)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'larceny' AS source, 'robbery' AS destination, count(*) FILTER (WHERE larceny IS NOT NULL AND robbery IS NOT NULL) AS n, (CASE WHEN regr_sxx(robbery, larceny) * regr_syy(robbery, larceny) = 0 OR regr_count(robbery, larceny) < 2 THEN NULL ELSE regr_sxy(robbery, larceny) / sqrt(regr_sxx(robbery, larceny) * regr_syy(robbery, larceny)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'larceny' AS source, 'aggravated_assault' AS destination, count(*) FILTER (WHERE larceny IS NOT NULL AND aggravated_assault IS NOT NULL) AS n, (CASE WHEN regr_sxx(aggravated_assault, larceny) * regr_syy(aggravated_assault, larceny) = 0 OR regr_count(aggravated_assault, larceny) < 2 THEN NULL ELSE regr_sxy(aggravated_assault, larceny) / sqrt(regr_sxx(aggravated_assault, larceny) * regr_syy(aggravated_assault, larceny)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'larceny' AS source, 'property_crime' AS destination, count(*) FILTER (WHERE larceny IS NOT NULL AND property_crime IS NOT NULL) AS n, (CASE WHEN regr_sxx(property_crime, larceny) * regr_syy(property_crime, larceny) = 0 OR regr_count(property_crime, larceny) < 2 THEN NULL ELSE regr_sxy(property_crime, larceny) / sqrt(regr_sxx(property_crime, larceny) * regr_syy(property_crime, larceny)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'larceny' AS source, 'burglary' AS destination, count(*) FILTER (WHERE larceny IS NOT NULL AND burglary IS NOT NULL) AS n, (CASE WHEN regr_sxx(burglary, larceny) * regr_syy(burglary, larceny) = 0 OR regr_count(burglary, larceny) < 2 THEN NULL ELSE regr_sxy(burglary, larceny) / sqrt(regr_sxx(burglary, larceny) * regr_syy(burglary, larceny)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'larceny' AS source, 'larceny' AS destination, count(*) FILTER (WHERE larceny IS NOT NULL AND larceny IS NOT NULL) AS n, CASE WHEN (CASE WHEN regr_sxx(larceny, larceny) * regr_syy(larceny, larceny) = 0 OR regr_count(larceny, larceny) < 2 THEN NULL ELSE regr_sxy(larceny, larceny) / sqrt(regr_sxx(larceny, larceny) * regr_syy(larceny, larceny)) END) IS NOT NULL THEN 1.0 END AS correlation FROM area_rates
UNION ALL
SELECT 'larceny' AS source, 'motor_vehicle_theft' AS destination, count(*) FILTER (WHERE larceny IS NOT NULL AND motor_vehicle_theft IS NOT NULL) AS n, (CASE WHEN regr_sxx(motor_vehicle_theft, larceny) * regr_syy(motor_vehicle_theft, larceny) = 0 OR regr_count(motor_vehicle_theft, larceny) < 2 THEN NULL ELSE regr_sxy(motor_vehicle_theft, larceny) / sqrt(regr_sxx(motor_vehicle_theft, larceny) * regr_syy(motor_vehicle_theft, larceny)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'larceny' AS source, 'rape_final' AS destination, count(*) FILTER (WHERE larceny IS NOT NULL AND rape_final IS NOT NULL) AS n, (CASE WHEN regr_sxx(rape_final, larceny) * regr_syy(rape_final, larceny) = 0 OR regr_count(rape_final, larceny) < 2 THEN NULL ELSE regr_sxy(rape_final, larceny) / sqrt(regr_sxx(rape_final, larceny) * regr_syy(rape_final, larceny)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'motor_vehicle_theft' AS source, 'violent_crime' AS destination, count(*) FILTER (WHERE motor_vehicle_theft IS NOT NULL AND violent_crime IS NOT NULL) AS n, (CASE WHEN regr_sxx(violent_crime, motor_vehicle_theft) * regr_syy(violent_crime, motor_vehicle_theft) = 0 OR regr_count(violent_crime, motor_vehicle_theft) < 2 THEN NULL ELSE regr_sxy(violent_crime, motor_vehicle_theft) / sqrt(regr_sxx(violent_crime, motor_vehicle_theft) * regr_syy(violent_crime, motor_vehicle_theft)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'motor_vehicle_theft' AS source, 'homicide' AS destination, count(*) FILTER (WHERE motor_vehicle_theft IS NOT NULL AND homicide IS NOT NULL) AS n, (CASE WHEN regr_sxx(homicide, motor_vehicle_theft) * regr_syy(homicide, motor_vehicle_theft) = 0 OR regr_count(homicide, motor_vehicle_theft) < 2 THEN NULL ELSE regr_sxy(homicide, motor_vehicle_theft) / sqrt(regr_sxx(homicide, motor_vehicle_theft) * regr_syy(homicide, motor_vehicle_theft)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'motor_vehicle_theft' AS source, 'robbery' AS destination, count(*) FILTER (WHERE motor_vehicle_theft IS NOT NULL AND robbery IS NOT NULL) AS n, (CASE WHEN regr_sxx(robbery, motor_vehicle_theft) * regr_syy(robbery, motor_vehicle_theft) = 0 OR regr_count(robbery, motor_vehicle_theft) < 2 THEN NULL ELSE regr_sxy(robbery, motor_vehicle_theft) / sqrt(regr_sxx(robbery, motor_vehicle_theft) * regr_syy(robbery, motor_vehicle_theft)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'motor_vehicle_theft' AS source, 'aggravated_assault' AS destination, count(*) FILTER (WHERE motor_vehicle_theft IS NOT NULL AND aggravated_assault IS NOT NULL) AS n, (CASE WHEN regr_sxx(aggravated_assault, motor_vehicle_theft) * regr_syy(aggravated_assault, motor_vehicle_theft) = 0 OR regr_count(aggravated_assault, motor_vehicle_theft) < 2 THEN NULL ELSE regr_sxy(aggravated_assault, motor_vehicle_theft) / sqrt(regr_sxx(aggravated_assault, motor_vehicle_theft) * regr_syy(aggravated_assault, motor_vehicle_theft)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'motor_vehicle_theft' AS source, 'property_crime' AS destination, count(*) FILTER (WHERE motor_vehicle_theft IS NOT NULL AND property_crime IS NOT NULL) AS n, (CASE WHEN regr_sxx(property_crime, motor_vehicle_theft) * regr_syy(property_crime, motor_vehicle_theft) = 0 OR regr_count(property_crime, motor_vehicle_theft) < 2 THEN NULL ELSE regr_sxy(property_crime, motor_vehicle_theft) / sqrt(regr_sxx(property_crime, motor_vehicle_theft) * regr_syy(property_crime, motor_vehicle_theft)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'motor_vehicle_theft' AS source, 'burglary' AS destination, count(*) FILTER (WHERE motor_vehicle_theft IS NOT NULL AND burglary IS NOT NULL) AS n, (CASE WHEN regr_sxx(burglary, motor_vehicle_theft) * regr_syy(burglary, motor_vehicle_theft) = 0 OR regr_count(burglary, motor_vehicle_theft) < 2 THEN NULL ELSE regr_sxy(burglary, motor_vehicle_theft) / sqrt(regr_sxx(burglary, motor_vehicle_theft) * regr_syy(burglary, motor_vehicle_theft)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'motor_vehicle_theft' AS source, 'larceny' AS destination, count(*) FILTER (WHERE motor_vehicle_theft IS NOT NULL AND larceny IS NOT NULL) AS n, (CASE WHEN regr_sxx(larceny, motor_vehicle_theft) * regr_syy(larceny, motor_vehicle_theft) = 0 OR regr_count(larceny, motor_vehicle_theft) < 2 THEN NULL ELSE regr_sxy(larceny, motor_vehicle_theft) / sqrt(regr_sxx(larceny, motor_vehicle_theft) * regr_syy(larceny, motor_vehicle_theft)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'motor_vehicle_theft' AS source, 'motor_vehicle_theft' AS destination, count(*) FILTER (WHERE motor_vehicle_theft IS NOT NULL AND motor_vehicle_theft IS NOT NULL) AS n, CASE WHEN (CASE WHEN regr_sxx(motor_vehicle_theft, motor_vehicle_theft) * regr_syy(motor_vehicle_theft, motor_vehicle_theft) = 0 OR regr_count(motor_vehicle_theft, motor_vehicle_theft) < 2 THEN NULL ELSE regr_sxy(motor_vehicle_theft, motor_vehicle_theft) / sqrt(regr_sxx(motor_vehicle_theft, motor_vehicle_theft) * regr_syy(motor_vehicle_theft, motor_vehicle_theft)) END) IS NOT NULL THEN 1.0 END AS correlation FROM area_rates
UNION ALL
SELECT 'motor_vehicle_theft' AS source, 'rape_final' AS destination, count(*) FILTER (WHERE motor_vehicle_theft IS NOT NULL AND rape_final IS NOT NULL) AS n, (CASE WHEN regr_sxx(rape_final, motor_vehicle_theft) * regr_syy(rape_final, motor_vehicle_theft) = 0 OR regr_count(rape_final, motor_vehicle_theft) < 2 THEN NULL ELSE regr_sxy(rape_final, motor_vehicle_theft) / sqrt(regr_sxx(rape_final, motor_vehicle_theft) * regr_syy(rape_final, motor_vehicle_theft)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'rape_final' AS source, 'violent_crime' AS destination, count(*) FILTER (WHERE rape_final IS NOT NULL AND violent_crime IS NOT NULL) AS n, (CASE WHEN regr_sxx(violent_crime, rape_final) * regr_syy(violent_crime, rape_final) = 0 OR regr_count(violent_crime, rape_final) < 2 THEN NULL ELSE regr_sxy(violent_crime, rape_final) / sqrt(regr_sxx(violent_crime, rape_final) * regr_syy(violent_crime, rape_final)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'rape_final' AS source, 'homicide' AS destination, count(*) FILTER (WHERE rape_final IS NOT NULL AND homicide IS NOT NULL) AS n, (CASE WHEN regr_sxx(homicide, rape_final) * regr_syy(homicide, rape_final) = 0 OR regr_count(homicide, rape_final) < 2 THEN NULL ELSE regr_sxy(homicide, rape_final) / sqrt(regr_sxx(homicide, rape_final) * regr_syy(homicide, rape_final)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'rape_final' AS source, 'robbery' AS destination, count(*) FILTER (WHERE rape_final IS NOT NULL AND robbery IS NOT NULL) AS n, (CASE WHEN regr_sxx(robbery, rape_final) * regr_syy(robbery, rape_final) = 0 OR regr_count(robbery, rape_final) < 2 THEN NULL ELSE regr_sxy(robbery, rape_final) / sqrt(regr_sxx(robbery, rape_final) * regr_syy(robbery, rape_final)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'rape_final' AS source, 'aggravated_assault' AS destination, count(*) FILTER (WHERE rape_final IS NOT NULL AND aggravated_assault IS NOT NULL) AS n, (CASE WHEN regr_sxx(aggravated_assault, rape_final) * regr_syy(aggravated_assault, rape_final) = 0 OR regr_count(aggravated_assault, rape_final) < 2 THEN NULL ELSE regr_sxy(aggravated_assault, rape_final) / sqrt(regr_sxx(aggravated_assault, rape_final) * regr_syy(aggravated_assault, rape_final)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'rape_final' AS source, 'property_crime' AS destination, count(*) FILTER (WHERE rape_final IS NOT NULL AND property_crime IS NOT NULL) AS n, (CASE WHEN regr_sxx(property_crime, rape_final) * regr_syy(property_crime, rape_final) = 0 OR regr_count(property_crime, rape_final) < 2 THEN NULL ELSE regr_sxy(property_crime, rape_final) / sqrt(regr_sxx(property_crime, rape_final) * regr_syy(property_crime, rape_final)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'rape_final' AS source, 'burglary' AS destination, count(*) FILTER (WHERE rape_final IS NOT NULL AND burglary IS NOT NULL) AS n, (CASE WHEN regr_sxx(burglary, rape_final) * regr_syy(burglary, rape_final) = 0 OR regr_count(burglary, rape_final) < 2 THEN NULL ELSE regr_sxy(burglary, rape_final) / sqrt(regr_sxx(burglary, rape_final) * regr_syy(burglary, rape_final)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'rape_final' AS source, 'larceny' AS destination, count(*) FILTER (WHERE rape_final IS NOT NULL AND larceny IS NOT NULL) AS n, (CASE WHEN regr_sxx(larceny, rape_final) * regr_syy(larceny, rape_final) = 0 OR regr_count(larceny, rape_final) < 2 THEN NULL ELSE regr_sxy(larceny, rape_final) / sqrt(regr_sxx(larceny, rape_final) * regr_syy(larceny, rape_final)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'rape_final' AS source, 'motor_vehicle_theft' AS destination, count(*) FILTER (WHERE rape_final IS NOT NULL AND motor_vehicle_theft IS NOT NULL) AS n, (CASE WHEN regr_sxx(motor_vehicle_theft, rape_final) * regr_syy(motor_vehicle_theft, rape_final) = 0 OR regr_count(motor_vehicle_theft, rape_final) < 2 THEN NULL ELSE regr_sxy(motor_vehicle_theft, rape_final) / sqrt(regr_sxx(motor_vehicle_theft, rape_final) * regr_syy(motor_vehicle_theft, rape_final)) END) AS correlation FROM area_rates
UNION ALL
SELECT 'rape_final' AS source, 'rape_final' AS destination, count(*) FILTER (WHERE rape_final IS NOT NULL AND rape_final IS NOT NULL) AS n, CASE WHEN (CASE WHEN regr_sxx(rape_final, rape_final) * regr_syy(rape_final, rape_final) = 0 OR regr_count(rape_final, rape_final) < 2 THEN NULL ELSE regr_sxy(rape_final, rape_final) / sqrt(regr_sxx(rape_final, rape_final) * regr_syy(rape_final, rape_final)) END) IS NOT NULL THEN 1.0 END AS correlation FROM area_rates
