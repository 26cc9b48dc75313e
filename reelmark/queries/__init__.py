"""Predefined pipeline runs and reports over a folder of Parquet tables.

Each query takes ``(spark, folder)`` and returns a DataFrame. Queries that load data write to a new
lake under ``spark.checkpoint.dir`` and leave the input folder unchanged. The ``*_sql`` modules
contain the equivalent DuckDB SQL, which the tests use as a reference.
"""
