"""Batch jobs, with one package per dataset.

Each package defines the dataset's cleaning rules and reports as DataFrame functions, plus up to
three modules built on them:

* ``job`` reads from a source directory and writes to an output directory;
* ``queries`` contains functions that take ``(spark, data_dir)``, read a directory of raw Parquet
  tables, and write any output to a new work directory;
* ``duckdb_sql`` provides independent reference implementations of those queries for the tests.
"""
