"""Predefined reports. Each takes a SparkSession and the directory containing the tables, and returns a DataFrame.

The ``*_sql`` modules reimplement the reports in DuckDB SQL as an independent reference for the tests.
"""
