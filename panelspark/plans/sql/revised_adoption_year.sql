SELECT area_code,
       CAST(min(year) FILTER (WHERE rape_revised IS NOT NULL) AS INTEGER) AS first_revised_year,
       CAST(max(year) FILTER (WHERE rape_legacy IS NOT NULL) AS INTEGER) AS last_legacy_year,
       count(*) FILTER (WHERE rape_legacy IS NOT NULL AND rape_revised IS NOT NULL) AS overlap_years
FROM clean GROUP BY area_code
