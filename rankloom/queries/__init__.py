"""Predefined queries: functions that take a SparkSession and a directory of Parquet tables and return a DataFrame.

Queries that persist results accept a ``workspace``, reuse results stored there for the same input, and resume
after an interruption. By default they create a new workspace under the shared checkpoint directory.
Each ``*_sql`` module holds the equivalent DuckDB SQL for its sibling module, which the tests use as a reference.
"""
