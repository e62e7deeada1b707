"""End-to-end jobs. Each takes a SparkSession and the folder holding the
input tables (``<root>/<table>.parquet``) and returns a DataFrame; jobs that
write stores take their output location as an argument or place it below the
session's shared work folder."""
