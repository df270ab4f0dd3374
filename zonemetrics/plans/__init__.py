"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries that run a job create a run directory under ``spark.checkpoint.dir`` and return the job's output.
Most queries have an equivalent in plain DuckDB SQL in an adjacent ``.sql`` file, which the tests use as
the reference implementation.
"""
