"""How the releases of an app were received, from the reviews posted while each was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.as_of import latest_fact
from storelens.operators.feed_reports import finite_polarity
from storelens.streaming.feed import unique_events


def events_with_release(releases: DataFrame, feed: DataFrame) -> DataFrame:
    """Every feed event once, with the ``release_id`` of its app's latest release at posting time; NULL before the first."""
    return latest_fact(unique_events(feed), releases, "App", "posted_at", "released_at", ["release_id"])


def release_reception(releases: DataFrame, events: DataFrame) -> DataFrame:
    """Per release: its events and their mean polarity, next to that of the app's release before.

    ``events`` come from :func:`events_with_release`. The mean is over finite polarities. Releases stand
    in the order of their time, then their id; an app's releases are few enough for one window.
    """
    received = events.filter("release_id IS NOT NULL").groupBy("release_id").agg(
        F.count(F.lit(1)).alias("_events"), F.avg(finite_polarity()).alias("Average_Sentiment_Polarity")
    )
    before = Window.partitionBy("App").orderBy("released_at", "release_id")
    return releases.join(received, "release_id", "left").select(
        "release_id",
        "App",
        "Version",
        F.coalesce("_events", F.lit(0)).alias("Events"),
        "Average_Sentiment_Polarity",
        F.lag("Average_Sentiment_Polarity").over(before).alias("Previous_Sentiment_Polarity"),
    )
