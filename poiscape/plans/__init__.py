"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Each query with a unique correct result has a DuckDB SQL reference implementation in the matching
``*_sql`` module. The reference is written as directly as possible, and the tests compare the two.
"""
