SELECT year, area_code, measure, value, area_code || '_' || measure AS series FROM values_long
