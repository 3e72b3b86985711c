SELECT area_code, CAST(sum(coalesce(rape_legacy, 0)) AS BIGINT) AS rl, CAST(sum(coalesce(rape_revised, 0)) AS BIGINT) AS rr,
       CAST(sum(coalesce(rape_revised, 0)) AS DOUBLE) / nullif(CAST(sum(coalesce(rape_legacy, 0)) AS DOUBLE), 0) AS factor
FROM clean GROUP BY area_code
