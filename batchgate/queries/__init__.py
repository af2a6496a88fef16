"""Predefined reports on the sales tables.

Each query takes ``(spark, data_dir)``, where ``data_dir`` contains ``<table>.parquet``. Queries
that write output use a new directory under ``spark.checkpoint.dir`` and return the data read
back from it. The ``*_sql`` modules provide equivalent DuckDB SQL for the tests.
"""
