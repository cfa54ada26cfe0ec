"""Predefined queries, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is a folder with one ``<table>.parquet`` per table. Queries that run a job use a
scratch lakehouse and return the job's persisted output. Where a result can be expressed in plain
SQL, a constant next to the query holds the DuckDB equivalent, and the tests compare the two.
"""
