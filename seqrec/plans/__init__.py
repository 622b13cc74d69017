"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, used as a reference in tests.
"""
