"""Reports on the review feed as a batch table: weekly charts, and sentiment before and after updates.

The feed delivers events more than once; every report counts each ``feed_id`` once.
Only the columns that a report needs take part in the de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.days import utc_day, utc_week
from storelens.functions.numbers import is_finite, parse_number
from storelens.operators.catalog import clean_apps
from storelens.operators.ranking import rank_all
from storelens.streaming.feed import unique_events


def finite_polarity() -> Column:
    """The event's polarity as a double; NULL unless it is a finite number."""
    polarity = parse_number("Sentiment_Polarity")
    return F.when(is_finite(polarity), polarity)


def weekly_review_chart(feed: DataFrame, places: int = 50) -> DataFrame:
    """The most reviewed apps of each UTC week, each with its place in the week before.

    Ranks go by events, then by App. ``Previous_Rank`` is the place among all apps of the calendar
    week before, also beyond ``places``; NULL without an event in it.
    """
    weekly = (
        unique_events(feed, columns=["App", "posted_at"])
        .groupBy(utc_week("posted_at").alias("Week"), "App")
        .agg(F.count(F.lit(1)).alias("Events"))
    )
    ranked = rank_all(weekly, "Week", [F.desc("Events"), F.asc("App")])
    before = ranked.select(F.date_add("Week", 7).alias("Week"), "App", F.col("Rank").alias("Previous_Rank"))
    return ranked.filter(F.col("Rank") <= places).join(before, ["Week", "App"], "left").select(
        "Week", "Rank", "App", "Events", "Previous_Rank"
    )


def update_sentiment_shift(catalog: DataFrame, feed: DataFrame) -> DataFrame:
    """Per app: events and mean polarity before and since the day of its latest catalogue update.

    Only events with a finite polarity count, and only apps that have some on both
    sides have a row. Events are summed per app and day before they meet the
    update, so a much reviewed app is joined as one row a day.
    """
    updates = clean_apps(catalog).groupBy("App").agg(F.max(F.to_date("Last_Updated")).alias("Last_Updated"))
    daily = (
        unique_events(feed, columns=["App", "posted_at", "Sentiment_Polarity"])
        .select("App", utc_day("posted_at").alias("_day"), finite_polarity().alias("_p"))
        .filter("_p IS NOT NULL")
        .groupBy("App", "_day")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("_p").alias("_sum"))
    )
    early = F.col("_day") < F.col("Last_Updated")
    sides = {"Before": early, "After": ~early}
    sums = daily.join(updates.filter("Last_Updated IS NOT NULL"), "App").groupBy("App", "Last_Updated").agg(
        *[F.sum(F.when(side, F.col("_n"))).alias(f"Events_{name}") for name, side in sides.items()],
        *[F.sum(F.when(side, F.col("_sum"))).alias(f"_sum_{name}") for name, side in sides.items()],
    )
    return sums.filter("Events_Before > 0 AND Events_After > 0").select(
        "App",
        "Last_Updated",
        "Events_Before",
        "Events_After",
        *[(F.col(f"_sum_{name}") / F.col(f"Events_{name}")).alias(f"Polarity_{name}") for name in sides],
    )
