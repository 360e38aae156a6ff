"""Named jobs over a directory of datasets. Each job is a function of ``(spark, data_dir)`` that returns its result.

Jobs are configured with keyword arguments; durations are in seconds. A job that persists tables stores them and its
checkpoint under ``folder`` (``table`` for ingestion jobs), and later runs with the same folder process only new data.
If no folder is given, the job starts from scratch in a new directory under ``spark.checkpoint.dir``.

Most jobs have a DuckDB reference query, ``<NAME>_SQL``, that gives the expected result for their default settings.
Approximate jobs have a query for the exact result. The tests compare each job's output with its reference query.
"""
