"""Predefined analyses of a data directory, each a function that takes ``(spark, data_dir)``.

``data_dir`` contains one Parquet table per name in :data:`clickwake.schemas.TABLES`. Where an analysis can be
expressed in SQL, an adjacent ``*_SQL`` constant holds the equivalent DuckDB query, and the tests compare the results.
"""
