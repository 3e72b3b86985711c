SELECT report_id, count(*) AS copies FROM crime_estimates GROUP BY report_id HAVING count(*) > 1
