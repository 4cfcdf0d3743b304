"""End-to-end jobs over a directory of input tables.

Every job takes a SparkSession and the data directory, and returns a DataFrame. Jobs that write output also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain
DuckDB reference queries that the tests compare job results against.
"""
