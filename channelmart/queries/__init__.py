"""Predefined queries: each ``query(spark, data_dir)`` runs on the Parquet tables in ``data_dir``.

Queries that write output use their ``output_dir`` argument, which defaults to a new folder under
``spark.checkpoint.dir``. Input tables are never modified. The ``_SQL`` constant next to a query is its
DuckDB equivalent, and the tests compare their results.
"""
