"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains the Parquet tables declared in :mod:`tabflow.sources.tables`. A query that
runs a job writes to a new output directory under ``spark.checkpoint.dir``; call the job in
:mod:`tabflow.plans` or :mod:`tabflow.streaming` directly to choose the location.
"""
