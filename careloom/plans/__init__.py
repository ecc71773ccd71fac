"""Runnable jobs, one subpackage per area.

Every public function in a ``jobs`` module is a job. It takes a SparkSession and a directory of input tables and
returns a DataFrame. Jobs that persist data also take ``output_dir``: reuse a directory to resume from a previous
run, or omit it to create a new one under ``spark.checkpoint.dir``.

A ``.sql`` file next to a ``jobs`` module provides an independent reference implementation of a job in DuckDB SQL.
"""
