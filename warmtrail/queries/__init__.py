"""Preconfigured queries that run every job and report on a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame, using the standard settings in
:mod:`warmtrail.queries.settings`. Queries that write output use a new scratch directory and never
modify ``data_dir``. Each module has a companion ``*_sql.py`` with equivalent DuckDB SQL; the
tests compare the results of the two.
"""
