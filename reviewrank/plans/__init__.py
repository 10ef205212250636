"""Batch jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that persist output also take ``output_dir``. When rerun with the same directory, they resume
from or reuse its contents. By default they write to a new directory under ``spark.checkpoint.dir``.

Each module has a matching ``*_sql`` module with a reference implementation in plain DuckDB SQL. The
tests compare the two.
"""
