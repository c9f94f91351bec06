"""Query entry points that take ``(spark, data_dir)`` and read a directory of Parquet tables.

Queries that write data also accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a ``*_sql`` counterpart with DuckDB reference queries,
written independently of the Spark plans; the tests compare their results.
"""
