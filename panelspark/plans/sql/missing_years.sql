WITH span AS (SELECT area_code, min(year) AS lo, max(year) AS hi FROM area_prepared GROUP BY area_code),
grid AS (SELECT area_code, CAST(unnest(range(lo + 1, hi)) AS INTEGER) AS year FROM span)
SELECT g.area_code, g.year FROM grid g ANTI JOIN area_prepared p ON g.area_code = p.area_code AND g.year = p.year
