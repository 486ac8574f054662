"""Predefined queries: each takes ``(spark, data_dir)``, runs a job with its default settings and returns the result.

Queries write their tables, checkpoints and models to a new directory under ``spark.checkpoint.dir``. The
``*_sql`` modules provide DuckDB SQL reference implementations for the tests and are not designed to scale.
"""
