"""Loading the catalogue, review, feed and CSV-line tables from a folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; scans stay lazy so Catalyst prunes columns."""
    return spark.read.parquet(table_path(data_dir, name))
