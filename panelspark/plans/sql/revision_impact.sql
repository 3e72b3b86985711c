WITH once AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id) AS c FROM crime_estimates) WHERE c = 1
              AND year IS NOT NULL AND area_code IS NOT NULL),
k AS (SELECT year, area_code, arg_min_null(population, (loaded_at, report_id)) AS f_population, arg_min_null(violent_crime, (loaded_at, report_id)) AS f_violent_crime, arg_min_null(homicide, (loaded_at, report_id)) AS f_homicide, arg_min_null(robbery, (loaded_at, report_id)) AS f_robbery, arg_min_null(aggravated_assault, (loaded_at, report_id)) AS f_aggravated_assault, arg_min_null(property_crime, (loaded_at, report_id)) AS f_property_crime, arg_min_null(burglary, (loaded_at, report_id)) AS f_burglary, arg_min_null(larceny, (loaded_at, report_id)) AS f_larceny, arg_min_null(motor_vehicle_theft, (loaded_at, report_id)) AS f_motor_vehicle_theft, arg_max_null(population, (loaded_at, report_id)) AS l_population, arg_max_null(violent_crime, (loaded_at, report_id)) AS l_violent_crime, arg_max_null(homicide, (loaded_at, report_id)) AS l_homicide, arg_max_null(robbery, (loaded_at, report_id)) AS l_robbery, arg_max_null(aggravated_assault, (loaded_at, report_id)) AS l_aggravated_assault, arg_max_null(property_crime, (loaded_at, report_id)) AS l_property_crime, arg_max_null(burglary, (loaded_at, report_id)) AS l_burglary, arg_max_null(larceny, (loaded_at, report_id)) AS l_larceny, arg_max_null(motor_vehicle_theft, (loaded_at, report_id)) AS l_motor_vehicle_theft FROM once GROUP BY year, area_code)
SELECT year, 'population' AS measure, CAST(sum(f_population) AS BIGINT) AS first_total, CAST(sum(l_population) AS BIGINT) AS latest_total, CAST(sum(l_population) AS BIGINT) - CAST(sum(f_population) AS BIGINT) AS change, count(*) FILTER (WHERE f_population IS DISTINCT FROM l_population) AS n_changed FROM k GROUP BY year
UNION ALL
SELECT year, 'violent_crime' AS measure, CAST(sum(f_violent_crime) AS BIGINT) AS first_total, CAST(sum(l_violent_crime) AS BIGINT) AS latest_total, CAST(sum(l_violent_crime) AS BIGINT) - CAST(sum(f_violent_crime) AS BIGINT) AS change, count(*) FILTER (WHERE f_violent_crime IS DISTINCT FROM l_violent_crime) AS n_changed FROM k GROUP BY year
UNION ALL
SELECT year, 'homicide' AS measure, CAST(sum(f_homicide) AS BIGINT) AS first_total, CAST(sum(l_homicide) AS BIGINT) AS latest_total, CAST(sum(l_homicide) AS BIGINT) - CAST(sum(f_homicide) AS BIGINT) AS change, count(*) FILTER (WHERE f_homicide IS DISTINCT FROM l_homicide) AS n_changed FROM k GROUP BY year
UNION ALL
SELECT year, 'robbery' AS measure, CAST(sum(f_robbery) AS BIGINT) AS first_total, CAST(sum(l_robbery) AS BIGINT) AS latest_total, CAST(sum(l_robbery) AS BIGINT) - CAST(sum(f_robbery) AS BIGINT) AS change, count(*) FILTER (WHERE f_robbery IS DISTINCT FROM l_robbery) AS n_changed FROM k GROUP BY year
UNION ALL
SELECT year, 'aggravated_assault' AS measure, CAST(sum(f_aggravated_assault) AS BIGINT) AS first_total, CAST(sum(l_aggravated_assault) AS BIGINT) AS latest_total, CAST(sum(l_aggravated_assault) AS BIGINT) - CAST(sum(f_aggravated_assault) AS BIGINT) AS change, count(*) FILTER (WHERE f_aggravated_assault IS DISTINCT FROM l_aggravated_assault) AS n_changed FROM k GROUP BY year
UNION ALL
SELECT year, 'property_crime' AS measure, CAST(sum(f_property_crime) AS BIGINT) AS first_total, CAST(sum(l_property_crime) AS BIGINT) AS latest_total, CAST(sum(l_property_crime) AS BIGINT) - CAST(sum(f_property_crime) AS BIGINT) AS change, count(*) FILTER (WHERE f_property_crime IS DISTINCT FROM l_property_crime) AS n_changed FROM k GROUP BY year
UNION ALL
SELECT year, 'burglary' AS measure, CAST(sum(f_burglary) AS BIGINT) AS first_total, CAST(sum(l_burglary) AS BIGINT) AS latest_total, CAST(sum(l_burglary) AS BIGINT) - CAST(sum(f_burglary) AS BIGINT) AS change, count(*) FILTER (WHERE f_burglary IS DISTINCT FROM l_burglary) AS n_changed FROM k GROUP BY year
UNION ALL
SELECT year, 'larceny' AS measure, CAST(sum(f_larceny) AS BIGINT) AS first_total, CAST(sum(l_larceny) AS BIGINT) AS latest_total, CAST(sum(l_larceny) AS BIGINT) - CAST(sum(f_larceny) AS BIGINT) AS change, count(*) FILTER (WHERE f_larceny IS DISTINCT FROM l_larceny) AS n_changed FROM k GROUP BY year
UNION ALL
SELECT year, 'motor_vehicle_theft' AS measure, CAST(sum(f_motor_vehicle_theft) AS BIGINT) AS first_total, CAST(sum(l_motor_vehicle_theft) AS BIGINT) AS latest_total, CAST(sum(l_motor_vehicle_theft) AS BIGINT) - CAST(sum(f_motor_vehicle_theft) AS BIGINT) AS change, count(*) FILTER (WHERE f_motor_vehicle_theft IS DISTINCT FROM l_motor_vehicle_theft) AS n_changed FROM k GROUP BY year
