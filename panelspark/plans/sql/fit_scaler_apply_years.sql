WITH f AS (SELECT count(violent_crime) AS n_violent_crime, avg(CAST(violent_crime AS DOUBLE)) AS mean_violent_crime, stddev_samp(CAST(violent_crime AS DOUBLE)) AS sd_violent_crime, count(homicide) AS n_homicide, avg(CAST(homicide AS DOUBLE)) AS mean_homicide, stddev_samp(CAST(homicide AS DOUBLE)) AS sd_homicide, count(robbery) AS n_robbery, avg(CAST(robbery AS DOUBLE)) AS mean_robbery, stddev_samp(CAST(robbery AS DOUBLE)) AS sd_robbery, count(aggravated_assault) AS n_aggravated_assault, avg(CAST(aggravated_assault AS DOUBLE)) AS mean_aggravated_assault, stddev_samp(CAST(aggravated_assault AS DOUBLE)) AS sd_aggravated_assault, count(property_crime) AS n_property_crime, avg(CAST(property_crime AS DOUBLE)) AS mean_property_crime, stddev_samp(CAST(property_crime AS DOUBLE)) AS sd_property_crime, count(burglary) AS n_burglary, avg(CAST(burglary AS DOUBLE)) AS mean_burglary, stddev_samp(CAST(burglary AS DOUBLE)) AS sd_burglary, count(larceny) AS n_larceny, avg(CAST(larceny AS DOUBLE)) AS mean_larceny, stddev_samp(CAST(larceny AS DOUBLE)) AS sd_larceny, count(motor_vehicle_theft) AS n_motor_vehicle_theft, avg(CAST(motor_vehicle_theft AS DOUBLE)) AS mean_motor_vehicle_theft, stddev_samp(CAST(motor_vehicle_theft AS DOUBLE)) AS sd_motor_vehicle_theft, count(rape_final) AS n_rape_final, avg(CAST(rape_final AS DOUBLE)) AS mean_rape_final, stddev_samp(CAST(rape_final AS DOUBLE)) AS sd_rape_final FROM area_prepared WHERE year = 2020)
SELECT p.year, p.area_code,
  CASE WHEN p.violent_crime IS NULL THEN NULL WHEN f.n_violent_crime <= 1 OR f.sd_violent_crime = 0 OR f.sd_violent_crime IS NULL THEN 0.0 ELSE (p.violent_crime - f.mean_violent_crime) / f.sd_violent_crime END AS violent_crime,
  CASE WHEN p.homicide IS NULL THEN NULL WHEN f.n_homicide <= 1 OR f.sd_homicide = 0 OR f.sd_homicide IS NULL THEN 0.0 ELSE (p.homicide - f.mean_homicide) / f.sd_homicide END AS homicide,
  CASE WHEN p.robbery IS NULL THEN NULL WHEN f.n_robbery <= 1 OR f.sd_robbery = 0 OR f.sd_robbery IS NULL THEN 0.0 ELSE (p.robbery - f.mean_robbery) / f.sd_robbery END AS robbery,
  CASE WHEN p.aggravated_assault IS NULL THEN NULL WHEN f.n_aggravated_assault <= 1 OR f.sd_aggravated_assault = 0 OR f.sd_aggravated_assault IS NULL THEN 0.0 ELSE (p.aggravated_assault - f.mean_aggravated_assault) / f.sd_aggravated_assault END AS aggravated_assault,
  CASE WHEN p.property_crime IS NULL THEN NULL WHEN f.n_property_crime <= 1 OR f.sd_property_crime = 0 OR f.sd_property_crime IS NULL THEN 0.0 ELSE (p.property_crime - f.mean_property_crime) / f.sd_property_crime END AS property_crime,
  CASE WHEN p.burglary IS NULL THEN NULL WHEN f.n_burglary <= 1 OR f.sd_burglary = 0 OR f.sd_burglary IS NULL THEN 0.0 ELSE (p.burglary - f.mean_burglary) / f.sd_burglary END AS burglary,
  CASE WHEN p.larceny IS NULL THEN NULL WHEN f.n_larceny <= 1 OR f.sd_larceny = 0 OR f.sd_larceny IS NULL THEN 0.0 ELSE (p.larceny - f.mean_larceny) / f.sd_larceny END AS larceny,
  CASE WHEN p.motor_vehicle_theft IS NULL THEN NULL WHEN f.n_motor_vehicle_theft <= 1 OR f.sd_motor_vehicle_theft = 0 OR f.sd_motor_vehicle_theft IS NULL THEN 0.0 ELSE (p.motor_vehicle_theft - f.mean_motor_vehicle_theft) / f.sd_motor_vehicle_theft END AS motor_vehicle_theft,
  CASE WHEN p.rape_final IS NULL THEN NULL WHEN f.n_rape_final <= 1 OR f.sd_rape_final = 0 OR f.sd_rape_final IS NULL THEN 0.0 ELSE (p.rape_final - f.mean_rape_final) / f.sd_rape_final END AS rape_final
FROM area_prepared p, f
