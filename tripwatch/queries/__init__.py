"""Predefined jobs and reports over a data directory.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains the
Parquet tables described in ``inputs``. Queries that write data use an empty scratch warehouse.

Where a query can be expressed in SQL, an accompanying ``<NAME>_SQL`` constant provides an
independent reference implementation in DuckDB's dialect. The tests compare the two results.
"""
