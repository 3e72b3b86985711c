SELECT area_code, measure, max(value) FILTER (WHERE year = 1979) AS y1979, max(value) FILTER (WHERE year = 1980) AS y1980, max(value) FILTER (WHERE year = 1981) AS y1981, max(value) FILTER (WHERE year = 1982) AS y1982, max(value) FILTER (WHERE year = 1983) AS y1983, max(value) FILTER (WHERE year = 1984) AS y1984, max(value) FILTER (WHERE year = 1985) AS y1985, max(value) FILTER (WHERE year = 1986) AS y1986, max(value) FILTER (WHERE year = 1987) AS y1987, max(value) FILTER (WHERE year = 1988) AS y1988, max(value) FILTER (WHERE year = 1989) AS y1989, max(value) FILTER (WHERE year = 1990) AS y1990, max(value) FILTER (WHERE year = 1991) AS y1991, max(value) FILTER (WHERE year = 1992) AS y1992, max(value) FILTER (WHERE year = 1993) AS y1993, max(value) FILTER (WHERE year = 1994) AS y1994, max(value) FILTER (WHERE year = 1995) AS y1995, max(value) FILTER (WHERE year = 1996) AS y1996, max(value) FILTER (WHERE year = 1997) AS y1997, max(value) FILTER (WHERE year = 1998) AS y1998, max(value) FILTER (WHERE year = 1999) AS y1999, max(value) FILTER (WHERE year = 2000) AS y2000, max(value) FILTER (WHERE year = 2001) AS y2001, max(value) FILTER (WHERE year = 2002) AS y2002, max(value) FILTER (WHERE year = 2003) AS y2003, max(value) FILTER (WHERE year = 2004) AS y2004, max(value) FILTER (WHERE year = 2005) AS y2005, max(value) FILTER (WHERE year = 2006) AS y2006, max(value) FILTER (WHERE year = 2007) AS y2007, max(value) FILTER (WHERE year = 2008) AS y2008, max(value) FILTER (WHERE year = 2009) AS y2009, max(value) FILTER (WHERE year = 2010) AS y2010, max(value) FILTER (WHERE year = 2011) AS y2011, max(value) FILTER (WHERE year = 2012) AS y2012, max(value) FILTER (WHERE year = 2013) AS y2013, max(value) FILTER (WHERE year = 2014) AS y2014, max(value) FILTER (WHERE year = 2015) AS y2015, max(value) FILTER (WHERE year = 2016) AS y2016, max(value) FILTER (WHERE year = 2017) AS y2017, max(value) FILTER (WHERE year = 2018) AS y2018, max(value) FILTER (WHERE year = 2019) AS y2019, max(value) FILTER (WHERE year = 2020) AS y2020 FROM values_long GROUP BY area_code, measure
