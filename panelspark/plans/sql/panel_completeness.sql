SELECT count(*) AS n_rows, count(DISTINCT year) AS n_years, count(DISTINCT area_code) AS n_entities,
       count(DISTINCT year) * count(DISTINCT area_code) AS n_expected,
       count(DISTINCT year) * count(DISTINCT area_code) - count(*) AS n_missing,
       count(*) FILTER (WHERE area_code = 'TOTAL') AS n_total_rows
FROM prepared
