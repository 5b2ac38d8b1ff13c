"""How an app's listing changed from one listing to the next, ordered by update date.

Consecutive pairs need an order within each app. A single window per app
would give one task every listing of a heavily listed app, so the work is
split three ways:

1. exact copies of a listing collapse into one row (map-side partial
   aggregation), since a copy changes nothing;
2. each app's listings are cut into calendar-day buckets and ordered
   inside each (App, day) window, giving every pair within a day;
3. the pair that crosses from one bucket to the next links the last
   listing of the previous day with listings to the first of the day. Those
   ends come from a per-(App, day) aggregate, so the window that orders
   days sees one row per app-day, not one per listing.

Listings are ordered by update date and then by every other column, so the
order is total and the result deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.catalog import clean_apps

# Columns compared between consecutive listings, in catalogue order.
CHANGE_COLUMNS = (
    "Category", "Rating", "Reviews", "Size", "Installs", "Type", "Price", "Content_Rating",
    "Genres", "Last_Updated", "Current_Version", "Minimum_Android_Version",
)

# The order of listings within an app: update date first, then the others.
ORDER_COLUMNS = (
    "Last_Updated", "Reviews", "Rating", "Size", "Price", "Category", "Genres", "Installs",
    "Type", "Content_Rating", "Current_Version", "Minimum_Android_Version",
)


def _listing() -> Column:
    return F.struct(*[F.col(c) for c in CHANGE_COLUMNS])


def _order_key() -> Column:
    return F.struct(*[F.col(c) for c in ORDER_COLUMNS])


def _changes(before: Column, after: Column) -> Column:
    """Names of the fields that differ (NULL-safe) between two listing structs."""
    flags = [F.when(~before[c].eqNullSafe(after[c]), F.lit(c)) for c in CHANGE_COLUMNS]
    return F.array_compact(F.array(*flags))


def catalog_change_log(catalog: DataFrame) -> DataFrame:
    """One row per pair of consecutive distinct dated listings of an app: dates and changed fields."""
    dated = clean_apps(catalog).filter(F.col("Last_Updated").isNotNull()).dropDuplicates()
    bucketed = dated.select(
        "App",
        F.to_date("Last_Updated").alias("_day"),
        _listing().alias("_row"),
        _order_key().alias("_key"),
    )
    in_day = Window.partitionBy("App", "_day").orderBy("_key")
    within = bucketed.select(
        "App", F.lag("_row").over(in_day).alias("_from"), F.col("_row").alias("_to")
    ).filter(F.col("_from").isNotNull())
    ends = bucketed.groupBy("App", "_day").agg(
        F.min_by("_row", "_key").alias("_first"), F.max_by("_row", "_key").alias("_last")
    )
    by_day = Window.partitionBy("App").orderBy("_day")
    across = ends.select(
        "App", F.lag("_last").over(by_day).alias("_from"), F.col("_first").alias("_to")
    ).filter(F.col("_from").isNotNull())
    pairs = within.unionByName(across)
    return pairs.select(
        "App",
        F.col("_from.Last_Updated").alias("From_Updated"),
        F.col("_to.Last_Updated").alias("To_Updated"),
        _changes(F.col("_from"), F.col("_to")).alias("Changed_Fields"),
    )
