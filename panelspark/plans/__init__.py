"""End-to-end jobs over the landed crime-estimate tables.

Each job takes a SparkSession and the folder that holds the landed Parquet
tables and returns a DataFrame. Jobs compose lazily from the cleaned panel, so
Spark plans each one as a whole: filters and projections reach the scan and
only the columns a report needs are read.
"""
