WITH once AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id) AS k FROM crime_estimates) WHERE k = 1
              AND area_code IS NOT NULL AND area_name IS NOT NULL),
counts AS (SELECT area_code, area_name, count(*) AS c FROM once GROUP BY area_code, area_name),
best AS (SELECT area_code, area_name AS canonical FROM (
           SELECT *, row_number() OVER (PARTITION BY area_code ORDER BY c DESC, area_name) AS rk FROM counts) WHERE rk = 1),
folded AS (SELECT area_code, count(DISTINCT lower(regexp_replace(area_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS n_folded
           FROM once GROUP BY area_code)
SELECT c.area_code, count(*) AS n_raw, any_value(f.n_folded) AS n_folded, any_value(b.canonical) AS canonical
FROM counts c JOIN folded f USING (area_code) JOIN best b USING (area_code) GROUP BY c.area_code
