SELECT area_code, measure, count(*) AS n_years, avg(value) AS mean_rate,
       CASE WHEN count(*) >= 2 THEN stddev_samp(value) END AS sd_rate,
       (CASE WHEN count(*) >= 2 THEN stddev_samp(value) END) / nullif(avg(value), 0) AS cv
FROM rates_long WHERE value IS NOT NULL GROUP BY area_code, measure
