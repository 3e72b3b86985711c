WITH once AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id) AS k FROM crime_estimates) WHERE k = 1 AND year IS NOT NULL),
r AS (SELECT * REPLACE (coalesce(area_code, 'TOTAL') AS area_code) FROM once)
SELECT year, area_code, count(*) AS n_versions, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT (population, violent_crime, homicide, rape_legacy, rape_revised, robbery, aggravated_assault,
                       property_crime, burglary, larceny, motor_vehicle_theft)) > 1 AS changed
FROM r GROUP BY year, area_code HAVING count(*) >= 2
