SELECT year, measure, count(*) AS n,
  quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.9) AS p90, quantile_cont(value, 0.99) AS p99
FROM rates_long WHERE value IS NOT NULL GROUP BY year, measure
