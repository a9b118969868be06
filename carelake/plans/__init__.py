"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

They pass the directory's tables to the library's jobs; any job that writes data gets a new scratch
lake. The accompanying ``.sql`` files are independent DuckDB reference implementations.
"""
