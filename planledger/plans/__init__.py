"""Job entry points. Each takes a SparkSession and an input path, and returns a DataFrame.

The input path is read-only and is either a directory of ``<table>.parquet`` or a store root. Jobs
that write take a ``store_dir``; if it is omitted, they do a dry run against a new store in the
shared directory. Most jobs have an accompanying ``.sql`` file with the equivalent plain SQL query.
"""
