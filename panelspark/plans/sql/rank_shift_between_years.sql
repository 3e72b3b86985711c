WITH p AS (
  SELECT measure, area_code, max(value) FILTER (WHERE year = 1990) AS v0, max(value) FILTER (WHERE year = 2020) AS v1
  FROM rates_long WHERE year IN (1990, 2020) AND value IS NOT NULL GROUP BY measure, area_code
), q AS (SELECT * FROM p WHERE v0 IS NOT NULL AND v1 IS NOT NULL)
SELECT measure, area_code, CAST(rs AS INTEGER) AS rank_start, CAST(re AS INTEGER) AS rank_end, CAST(rs - re AS INTEGER) AS shift FROM (
  SELECT measure, area_code,
         row_number() OVER (PARTITION BY measure ORDER BY v0 DESC, area_code) AS rs,
         row_number() OVER (PARTITION BY measure ORDER BY v1 DESC, area_code) AS re
  FROM q)
