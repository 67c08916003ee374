"""Runnable jobs over the passenger, case, score and experiment tables.

Every job takes ``(spark, data)`` and returns a DataFrame. ``data`` is the directory containing the
tables, or a mapping from table name to path. Jobs that write output also take ``output_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules contain reference implementations in plain DuckDB SQL that the tests compare against.
"""
