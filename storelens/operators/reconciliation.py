"""Checking the batch archive of reviews against the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.schemas import REVIEW_COLUMNS
from storelens.streaming.feed import unique_events

COMPARED = (*REVIEW_COLUMNS, "posted_at")
MISSING, SURPLUS, ALTERED = "missing", "surplus", "altered"


def feed_archive_reconciliation(archive: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per ``feed_id`` on which the tables disagree: how, and in which columns.

    'missing' reviews are only in the feed, 'surplus' ones only in the archive; 'altered' ones
    differ in ``Changed_Columns``. Values are equal only if identical, and two NULLs are. What is
    shuffled and compared is a 64-bit hash of each value, so long texts stay where they are.
    """
    def hashes(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("feed_id", F.struct(*[F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(c) for c in COMPARED]).alias(name))

    ours, theirs = hashes(archive, "_archived"), unique_events(hashes(feed, "_delivered"), columns=["_delivered"])
    both = F.col("_archived").isNotNull() & F.col("_delivered").isNotNull()
    unequal = [F.when(~F.col(f"_archived.{c}").eqNullSafe(F.col(f"_delivered.{c}")), F.lit(c)) for c in COMPARED]
    changed = F.when(both, F.array_compact(F.array(*unequal))).otherwise(F.array().cast("array<string>"))
    return (
        ours.join(theirs, "feed_id", "full")
        .select(
            "feed_id",
            F.when(F.col("_archived").isNull(), MISSING).when(F.col("_delivered").isNull(), SURPLUS).otherwise(ALTERED).alias("Difference"),
            changed.alias("Changed_Columns"),
        )
        .filter((F.col("Difference") != ALTERED) | (F.size("Changed_Columns") > 0))
    )


def archive_repairs(archive: DataFrame, feed: DataFrame, report: DataFrame) -> DataFrame:
    """The feed's version of every missing or altered review, once, in the columns of the archive."""
    wanted = report.filter(F.col("Difference") != SURPLUS).select("feed_id")
    return unique_events(feed.join(wanted, "feed_id", "left_semi")).select(*archive.columns)
