SELECT a.year, a.area_code, a.measure, a.value AS rate, b.value AS prev_rate, a.value - b.value AS change
FROM rates_long a LEFT JOIN rates_long b ON a.area_code = b.area_code AND a.measure = b.measure AND b.year = a.year - 1
WHERE a.value IS NOT NULL
