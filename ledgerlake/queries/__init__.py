"""Predefined jobs and reports over a directory of input tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Any data it writes goes to a new
directory under ``spark.checkpoint.dir``; to maintain your own lake, call the plans and operators directly.

Where a result can be expressed exactly, an accompanying ``*_SQL`` constant provides an equivalent DuckDB query
over the same tables. The tests compare the two results.
"""
