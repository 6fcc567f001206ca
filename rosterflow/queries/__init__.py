"""Predefined queries over a folder of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. The input folder is never modified: jobs write to a
new scratch folder. Each module has a matching ``*_sql`` module with the equivalent DuckDB SQL.
"""
