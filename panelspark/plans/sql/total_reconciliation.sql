WITH a AS (
  SELECT year, count(*) FILTER (WHERE area_code <> 'TOTAL') AS n_areas, count(*) FILTER (WHERE area_code = 'TOTAL') AS n_total,
  sum(CAST(population AS DOUBLE)) FILTER (WHERE area_code = 'TOTAL') AS population__pub, sum(CAST(population AS DOUBLE)) FILTER (WHERE area_code <> 'TOTAL') AS population__sum,
  sum(CAST(violent_crime AS DOUBLE)) FILTER (WHERE area_code = 'TOTAL') AS violent_crime__pub, sum(CAST(violent_crime AS DOUBLE)) FILTER (WHERE area_code <> 'TOTAL') AS violent_crime__sum,
  sum(CAST(homicide AS DOUBLE)) FILTER (WHERE area_code = 'TOTAL') AS homicide__pub, sum(CAST(homicide AS DOUBLE)) FILTER (WHERE area_code <> 'TOTAL') AS homicide__sum,
  sum(CAST(robbery AS DOUBLE)) FILTER (WHERE area_code = 'TOTAL') AS robbery__pub, sum(CAST(robbery AS DOUBLE)) FILTER (WHERE area_code <> 'TOTAL') AS robbery__sum,
  sum(CAST(aggravated_assault AS DOUBLE)) FILTER (WHERE area_code = 'TOTAL') AS aggravated_assault__pub, sum(CAST(aggravated_assault AS DOUBLE)) FILTER (WHERE area_code <> 'TOTAL') AS aggravated_assault__sum,
  sum(CAST(property_crime AS DOUBLE)) FILTER (WHERE area_code = 'TOTAL') AS property_crime__pub, sum(CAST(property_crime AS DOUBLE)) FILTER (WHERE area_code <> 'TOTAL') AS property_crime__sum,
  sum(CAST(burglary AS DOUBLE)) FILTER (WHERE area_code = 'TOTAL') AS burglary__pub, sum(CAST(burglary AS DOUBLE)) FILTER (WHERE area_code <> 'TOTAL') AS burglary__sum,
  sum(CAST(larceny AS DOUBLE)) FILTER (WHERE area_code = 'TOTAL') AS larceny__pub, sum(CAST(larceny AS DOUBLE)) FILTER (WHERE area_code <> 'TOTAL') AS larceny__sum,
  sum(CAST(motor_vehicle_theft AS DOUBLE)) FILTER (WHERE area_code = 'TOTAL') AS motor_vehicle_theft__pub, sum(CAST(motor_vehicle_theft AS DOUBLE)) FILTER (WHERE area_code <> 'TOTAL') AS motor_vehicle_theft__sum,
  sum(CAST(rape_final AS DOUBLE)) FILTER (WHERE area_code = 'TOTAL') AS rape_final__pub, sum(CAST(rape_final AS DOUBLE)) FILTER (WHERE area_code <> 'TOTAL') AS rape_final__sum
  FROM prepared GROUP BY year HAVING count(*) FILTER (WHERE area_code = 'TOTAL') > 0
)
SELECT year, n_areas, 'population' AS measure, population__pub AS published, population__sum AS area_sum, population__pub - population__sum AS gap, population__pub / nullif(population__sum, 0) AS coverage_ratio FROM a
UNION ALL
SELECT year, n_areas, 'violent_crime' AS measure, violent_crime__pub AS published, violent_crime__sum AS area_sum, violent_crime__pub - violent_crime__sum AS gap, violent_crime__pub / nullif(violent_crime__sum, 0) AS coverage_ratio FROM a
UNION ALL
SELECT year, n_areas, 'homicide' AS measure, homicide__pub AS published, homicide__sum AS area_sum, homicide__pub - homicide__sum AS gap, homicide__pub / nullif(homicide__sum, 0) AS coverage_ratio FROM a
UNION ALL
SELECT year, n_areas, 'robbery' AS measure, robbery__pub AS published, robbery__sum AS area_sum, robbery__pub - robbery__sum AS gap, robbery__pub / nullif(robbery__sum, 0) AS coverage_ratio FROM a
UNION ALL
SELECT year, n_areas, 'aggravated_assault' AS measure, aggravated_assault__pub AS published, aggravated_assault__sum AS area_sum, aggravated_assault__pub - aggravated_assault__sum AS gap, aggravated_assault__pub / nullif(aggravated_assault__sum, 0) AS coverage_ratio FROM a
UNION ALL
SELECT year, n_areas, 'property_crime' AS measure, property_crime__pub AS published, property_crime__sum AS area_sum, property_crime__pub - property_crime__sum AS gap, property_crime__pub / nullif(property_crime__sum, 0) AS coverage_ratio FROM a
UNION ALL
SELECT year, n_areas, 'burglary' AS measure, burglary__pub AS published, burglary__sum AS area_sum, burglary__pub - burglary__sum AS gap, burglary__pub / nullif(burglary__sum, 0) AS coverage_ratio FROM a
UNION ALL
SELECT year, n_areas, 'larceny' AS measure, larceny__pub AS published, larceny__sum AS area_sum, larceny__pub - larceny__sum AS gap, larceny__pub / nullif(larceny__sum, 0) AS coverage_ratio FROM a
UNION ALL
SELECT year, n_areas, 'motor_vehicle_theft' AS measure, motor_vehicle_theft__pub AS published, motor_vehicle_theft__sum AS area_sum, motor_vehicle_theft__pub - motor_vehicle_theft__sum AS gap, motor_vehicle_theft__pub / nullif(motor_vehicle_theft__sum, 0) AS coverage_ratio FROM a
UNION ALL
SELECT year, n_areas, 'rape_final' AS measure, rape_final__pub AS published, rape_final__sum AS area_sum, rape_final__pub - rape_final__sum AS gap, rape_final__pub / nullif(rape_final__sum, 0) AS coverage_ratio FROM a
