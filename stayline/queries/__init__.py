"""Predefined queries. Each takes a session and a folder of Parquet tables, and returns a DataFrame.

Queries with an exact result have a matching constant containing an independent reference
implementation in DuckDB SQL. The tests compare each query's output against its reference SQL.
"""
