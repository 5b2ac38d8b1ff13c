"""Each row next to the one that follows it, for tables of any size."""

from __future__ import annotations

from collections.abc import Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_BYTES = 64 << 20


def with_next_row(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Adds ``next_<column>`` for each of ``columns``, from the row with the next larger ``key`` (a number).

    The row with the largest key gets the values of the first row. Rows that
    repeat a key follow each other in any order; rows with a null key get values
    of other such rows or nulls.

    Rows are dealt into ranges of keys, one task each, of about ``RANGE_BYTES`` of
    the first column, so that tasks stay as small when the table grows. A range's
    first row is also copied behind the range before. The bounds come from a
    sample of about 20 keys a range; they only decide how even the ranges are.
    """
    keyed = rows.filter(F.col(key).isNotNull())
    count, least, size = keyed.agg(F.count(F.lit(1)), F.min(key), F.sum(F.octet_length(columns[0]))).first()
    ranges = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-(size or 0) // RANGE_BYTES))
    picked = sorted(r[0] for r in keyed.select(key).sample(min(1.0, 20 * ranges / max(count, 1)), seed=1).collect())
    # Neighbouring 64-bit keys can be the same double, which then bounds one range only.
    bounds = sorted({float(k) for k in picked[:: max(1, -(-len(picked) // ranges))] if k > least})
    splits = [-inf, *(bounds or [0.0]), inf]
    dealt = Bucketizer(splits=splits, inputCol="_number", outputCol="_range", handleInvalid="keep").transform(
        rows.withColumn("_number", F.col(key).cast("double"))
    ).withColumn("_range", F.col("_range").cast("int"))
    firsts = dict(sorted(dealt.filter(F.col(key).isNotNull()).groupBy("_range").agg(F.min(key)).collect()))  # one row a range
    before = dict(zip(firsts, [*list(firsts)[-1:], *firsts]))
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("closes"))
    previous = F.element_at(F.lit([before.get(n, n) for n in range(len(splits))]), F.col("_range") + 1)
    copy = F.struct(previous.alias("range"), F.lit(True).alias("closes"))
    places = F.when(F.col(key).isin(list(firsts.values())), F.array(own, copy)).otherwise(F.array(own))
    order = Window.partitionBy("_range").orderBy("_closes", key)
    return (
        dealt.withColumn("_place", F.explode(places))
        .withColumns({"_range": F.col("_place.range"), "_closes": F.col("_place.closes")})
        .drop("_place", "_number")
        .repartitionById(len(splits), F.col("_range"))
        .withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
        .filter("NOT _closes")
        .drop("_range", "_closes")
    )
