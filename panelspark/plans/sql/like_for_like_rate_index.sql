WITH v AS (
  SELECT p.area_code, p.state_abbr, p.year, p.population, l.measure, l.value
  FROM area_prepared p JOIN values_long l ON l.area_code = p.area_code AND l.year = p.year
  WHERE p.population > 0 AND l.measure <> 'population' AND l.value IS NOT NULL
),
placed AS (
  SELECT 'TOTAL' AS region, * FROM v
  UNION ALL SELECT s.region, v.* FROM v JOIN states s ON s.state_abbr = v.state_abbr
),
steps AS (
  SELECT a.region, a.measure, a.year, count(b.year) AS n_areas,
         (sum(a.value) FILTER (b.year IS NOT NULL) / sum(a.population) FILTER (b.year IS NOT NULL))
           / nullif(sum(b.value) / sum(b.population), 0) AS change
  FROM placed a LEFT JOIN placed b
    ON b.region = a.region AND b.measure = a.measure AND b.area_code = a.area_code AND b.year = a.year - 1
  GROUP BY a.region, a.measure, a.year
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY region, measure ORDER BY year) AS k FROM steps)
SELECT region, measure, year, n_areas, change,
       CASE WHEN count(*) FILTER (k > 1 AND change IS NULL) OVER w = 0
            THEN 100.0 * coalesce(product(change) FILTER (k > 1) OVER w, 1) END AS rate_index
FROM numbered WINDOW w AS (PARTITION BY region, measure ORDER BY year)
