WITH r AS (SELECT *, coalesce(rape_revised, rape_legacy) AS rape_final FROM clean),
c AS (
  SELECT year, area_code, 'violent_crime' AS total, violent_crime AS reported, homicide + rape_final + robbery + aggravated_assault AS sum_of_parts FROM r
  UNION ALL
  SELECT year, area_code, 'property_crime' AS total, property_crime AS reported, burglary + larceny + motor_vehicle_theft AS sum_of_parts FROM r
)
SELECT year, area_code, total, reported, sum_of_parts, reported - sum_of_parts AS difference
FROM c WHERE reported <> sum_of_parts
