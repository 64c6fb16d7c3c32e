"""Predefined queries that take a SparkSession and a directory of ``<input name>.parquet`` tables.

Queries that save tables write to a new location in the shared scratch directory; use the jobs in
``riskweave.plans`` and ``riskweave.streaming`` to set the output location. Each ``*_sql`` module
holds the reference DuckDB SQL that the tests compare the matching query module against.
"""
