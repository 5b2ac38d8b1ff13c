"""Ranking within groups that stays balanced when one group holds most of the rows.

A ``row_number()`` window filtered to ``<= k`` is planned by Spark as a
two-phase group limit (``WindowGroupLimit``): every task first keeps only
its own top ``k`` rows of each group, and only those survivors are shuffled
by the group key for the final ranking. A genre or label holding a third of
all rows therefore sends at most ``k`` rows per task to the reducer instead
of all of its rows. The order must be complete (ties broken down to a unique
column) for the result to be exact and deterministic.

A complete ranking has no such shortcut. :func:`rank_all` sorts all rows by group
and order into ranges of equal size, numbers the rows of each range, and adds how
many rows of the group lie in the ranges before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import new_run_folder


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "Rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, numbered 1..k without gaps."""
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(F.col(rank_col) <= k)


def rank_all(df: DataFrame, group: str, order: list[Column], rank_col: str = "Rank") -> DataFrame:
    """Every row of ``df`` with its place in its ``group`` under ``order``, 1 for the first, without gaps.

    No task holds a whole group, only a range of the sorted rows. ``group`` is never null. The sorted
    rows are written below the cluster's shared folder, so that a repeated task can't move the ranges.
    """
    folder = new_run_folder(df.sparkSession, "ranked")
    ranges = df.orderBy(group, *order).withColumns({"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    ranges.write.parquet(folder)
    rows = df.sparkSession.read.parquet(folder)
    parts = rows.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(group, "_range", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    return rows.join(offsets, [group, "_range"]).select(*df.columns, (F.col("_row") + F.col("_offset")).cast("int").alias(rank_col))
