"""As-of joins: each event gets the latest fact of its key that was known at its time.

One window per key would give a single task all events of a much reviewed app. So
time is cut into days. The fact in force when a day starts comes from the last facts
of earlier days, of which there is one row per key and day. Within a day, events and
facts are put in order by a window per key and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.days import utc_day


def latest_fact(events: DataFrame, facts: DataFrame, key: str, event_time: str, fact_time: str, columns: list[str]) -> DataFrame:
    """``events`` with ``columns`` of the latest fact of the same ``key`` that isn't after the event, or NULLs.

    Of facts at the same time, the greatest by ``columns`` counts. ``key`` and both times are never null.
    """
    fact = F.struct(F.col(fact_time).alias("_time"), *columns).alias("_fact")
    marks = facts.select(key, utc_day(fact_time).alias("_day"), fact)
    rows = events.select(key, utc_day(event_time).alias("_day"), F.col(event_time).alias("_time"), F.struct(*events.columns).alias("_event"))
    ends = marks.groupBy(key, "_day").agg(F.max("_fact").alias("_fact"))
    days = ends.union(rows.select(key, "_day", F.lit(None).cast(ends.schema["_fact"].dataType)).distinct())
    earlier = Window.partitionBy(key).orderBy("_day_number").rangeBetween(Window.unboundedPreceding, -1)
    carried = (
        days.withColumn("_day_number", F.unix_date("_day"))
        .withColumn("_carried", F.last("_fact", ignorenulls=True).over(earlier))
        .filter("_fact IS NULL AND _carried IS NOT NULL")
        .select(key, "_day", F.col("_carried").alias("_fact"))
    )
    known = marks.union(carried).select(key, "_day", F.col("_fact._time").alias("_time"), F.lit(None).cast(rows.schema["_event"].dataType).alias("_event"), "_fact")
    lined_up = known.unionByName(rows, allowMissingColumns=True)
    so_far = Window.partitionBy(key, "_day").orderBy("_time", F.asc_nulls_last("_fact")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        lined_up.withColumn("_latest", F.last("_fact", ignorenulls=True).over(so_far))
        .filter("_event IS NOT NULL")
        .select("_event.*", *[F.col("_latest")[c].alias(c) for c in columns])
    )
