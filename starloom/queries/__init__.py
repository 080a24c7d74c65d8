"""Built-in jobs. Each takes ``(spark, data_dir)``, reads Parquet exports from ``data_dir`` and returns a DataFrame.

They are thin wrappers that select inputs and settings for functions in the other packages. Jobs that persist
tables also take an output ``root``, which defaults to a new directory under ``spark.checkpoint.dir``. ``sql``
provides DuckDB reference queries for most of them, for use in tests.
"""
