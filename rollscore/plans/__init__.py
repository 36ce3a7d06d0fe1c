"""Batch jobs on the warehouse.

Each job takes a SparkSession and the warehouse directory and returns a DataFrame. Jobs that write
tables also take ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module holds DuckDB reference queries for the corresponding job module. The tests
compare their results.
"""
