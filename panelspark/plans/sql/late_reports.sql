WITH once AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id) AS k FROM crime_estimates) WHERE k = 1 AND year IS NOT NULL)
SELECT year, count(*) AS n_rows,
       count(*) FILTER (WHERE loaded_at >= make_timestamptz(year + 2, 1, 1, 0, 0, 0, 'UTC')) AS n_late,
       CAST(max(floor((epoch_us(loaded_at) - epoch_us(make_timestamptz(year + 1, 1, 1, 0, 0, 0, 'UTC'))) / 86400000000.0)) AS BIGINT) AS max_lag_days
FROM once GROUP BY year
