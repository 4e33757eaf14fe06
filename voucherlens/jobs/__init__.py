"""Entry points: each job takes a SparkSession and the folder holding the raw
tables (``<folder>/<table>.parquet``) and returns a DataFrame."""
