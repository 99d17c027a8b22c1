"""Built-in queries over a data directory.

Each query takes a SparkSession and a directory of Parquet tables, and returns a DataFrame. Any
intermediate output is written to a new directory under `spark.checkpoint.dir`.
"""
