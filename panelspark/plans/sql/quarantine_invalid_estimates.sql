WITH once AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id) AS k FROM crime_estimates) WHERE k = 1)
SELECT report_id, year, area_code, reason FROM (
  SELECT report_id, year, area_code,
    CASE WHEN year IS NULL THEN 'missing_year'
         WHEN population IS NULL THEN 'missing_population'
         WHEN population = 0 THEN 'zero_population'
         WHEN violent_crime IS NULL OR homicide IS NULL OR robbery IS NULL OR aggravated_assault IS NULL
              OR property_crime IS NULL OR burglary IS NULL OR larceny IS NULL OR motor_vehicle_theft IS NULL THEN 'missing_count'
         WHEN area_code IS NOT NULL AND area_name IS NULL THEN 'missing_area_name'
         WHEN area_code IS NOT NULL AND state_abbr IS NULL THEN 'missing_state'
    END AS reason
  FROM once) WHERE reason IS NOT NULL
