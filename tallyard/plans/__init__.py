"""Predefined jobs. Each takes a SparkSession and the source data directory, and returns its result.

A job module's companion ``*_sql`` module is a reference implementation in plain DuckDB SQL, written independently
of the Spark code. The tests compare their results.
"""
