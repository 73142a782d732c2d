"""Jobs and analyses exposed as ``(spark, data_dir)`` functions that return their results.

``data_dir`` contains the input tables as ``<name>.parquet``. Jobs write any output to a new folder
under ``spark.checkpoint.dir`` and never modify their input. The ``*_SQL`` constants are equivalent
DuckDB queries that the tests use as reference implementations.
"""
