"""Runnable jobs: read the tables of a data folder, run an operator, write or return the result.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the
``app_catalog``, ``app_reviews``, ``review_feed`` and ``raw_csv_lines`` Parquet
tables, and returns a DataFrame. Jobs that export files write under the given
``output`` folder (or a fresh folder below ``spark.checkpoint.dir``) and
return what they wrote, read back; an existing ``output`` is replaced only
when the caller passes ``replace=True``.
"""
