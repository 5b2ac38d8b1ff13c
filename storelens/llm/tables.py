"""Intermediate tables of multi-step operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from storelens.session import new_run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder on the cluster's shared storage and read back.

    Later steps then start from files: a lost executor repeats no earlier
    step, and a value that depends on task order is fixed once.
    """
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
