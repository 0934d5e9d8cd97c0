"""Batch jobs, grouped by subject.

In each package the jobs take DataFrames, paths and parameters. The package's `queries` module runs them on the datasets
in a data directory, and an adjacent NAME.sql defines the expected result of query NAME in DuckDB SQL.
"""
