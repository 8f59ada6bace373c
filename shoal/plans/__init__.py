"""Predefined analyses over a directory of Parquet tables.

Every plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write tables, models or reports also take
an ``output`` directory, which defaults to scratch storage that lasts only as long as the application. Reusing a
directory resumes a stream or store from its existing state.

The ``*_sql`` modules provide equivalent DuckDB SQL queries, which the tests use as reference implementations.
"""
