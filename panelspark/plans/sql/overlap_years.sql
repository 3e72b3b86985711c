SELECT year, area_code, rape_legacy, rape_revised FROM clean WHERE rape_legacy IS NOT NULL AND rape_revised IS NOT NULL
