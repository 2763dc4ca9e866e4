"""Jobs: the operators composed into the layers of the monitor.

Every public job here takes a SparkSession and the folder that holds the
tables (``<folder>/<table>.parquet``) and returns a DataFrame.
"""
