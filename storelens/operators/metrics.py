"""Rollups of the cleaned catalogue: per type, audience, install tier, genre, month.

All are hash aggregations with map-side partial aggregation; exploded list
fields are exploded right before the aggregation so the shuffle carries only
the grouped key and the aggregated values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.listing import android_min_version, install_floor
from storelens.functions.numbers import is_finite
from storelens.operators.catalog import clean_apps
from storelens.operators.ranking import top_k_per_group
from storelens.schemas import CATALOG_COLUMNS


def _finite_mean(c: str):
    return F.avg(F.when(is_finite(c), F.col(c)))


def type_metrics(catalog: DataFrame) -> DataFrame:
    """Per Type text: listings, mean finite rating, priced listings and mean euro price."""
    return clean_apps(catalog).groupBy("Type").agg(
        F.count(F.lit(1)).alias("Listings"),
        _finite_mean("Rating").alias("Average_Rating"),
        F.count("Price").alias("Priced_Listings"),
        F.avg("Price").alias("Average_Price_EUR"),
    )


def content_rating_metrics(catalog: DataFrame) -> DataFrame:
    """Per audience content rating: listings, distinct apps and mean finite rating."""
    return clean_apps(catalog).groupBy("Content_Rating").agg(
        F.count(F.lit(1)).alias("Listings"),
        F.count_distinct("App").alias("Distinct_Apps"),
        _finite_mean("Rating").alias("Average_Rating"),
    )


def install_tier_metrics(catalog: DataFrame) -> DataFrame:
    """Per install tier text: its numeric floor, listings, total store reviews, mean finite rating."""
    return (
        clean_apps(catalog)
        .groupBy("Installs")
        .agg(
            F.count(F.lit(1)).alias("Listings"),
            F.try_sum("Reviews").alias("Total_Reviews"),
            _finite_mean("Rating").alias("Average_Rating"),
        )
        .select(
            "Installs",
            install_floor("Installs").alias("Installs_Min"),
            "Listings",
            "Total_Reviews",
            "Average_Rating",
        )
    )


def paid_genre_prices(catalog: DataFrame) -> DataFrame:
    """Per genre over priced listings: count, min, max and mean euro price."""
    priced = clean_apps(catalog).filter(F.col("Price").isNotNull())
    return (
        priced.select(F.explode("Genres").alias("Genre"), "Price")
        .groupBy("Genre")
        .agg(
            F.count(F.lit(1)).alias("Priced_Listings"),
            F.min("Price").alias("Min_Price_EUR"),
            F.max("Price").alias("Max_Price_EUR"),
            F.avg("Price").alias("Average_Price_EUR"),
        )
    )


def monthly_update_activity(catalog: DataFrame) -> DataFrame:
    """Listings and distinct apps per calendar month of the last update."""
    dated = clean_apps(catalog).filter(F.col("Last_Updated").isNotNull())
    return (
        dated.select(F.trunc(F.to_date("Last_Updated"), "month").alias("Month"), "App")
        .groupBy("Month")
        .agg(F.count(F.lit(1)).alias("Listings"), F.count_distinct("App").alias("Distinct_Apps"))
    )


def stale_listings(catalog: DataFrame, max_days: int = 365) -> DataFrame:
    """Apps whose latest update is more than ``max_days`` before the newest update overall.

    The newest update is a scalar subquery: Spark evaluates it once and
    inlines the value, so no join or single-partition window is needed.
    """
    per_app = (
        clean_apps(catalog)
        .filter(F.col("Last_Updated").isNotNull())
        .groupBy("App")
        .agg(F.max("Last_Updated").alias("Last_Updated"))
    )
    newest = per_app.agg(F.max("Last_Updated")).scalar()
    days = F.datediff(F.to_date(newest), F.to_date("Last_Updated"))
    return per_app.select("App", "Last_Updated", days.alias("Days_Stale")).filter(
        F.col("Days_Stale") > max_days
    )


def genre_rating_histogram(catalog: DataFrame) -> DataFrame:
    """Listings per genre and half-star bucket of finite ratings."""
    rows = clean_apps(catalog).filter(is_finite("Rating"))
    return (
        rows.select(
            F.explode("Genres").alias("Genre"),
            (F.floor(F.col("Rating") * 2) / 2).cast("double").alias("Bucket"),
        )
        .groupBy("Genre", "Bucket")
        .agg(F.count(F.lit(1)).alias("Listings"))
    )


def min_android_version_counts(catalog: DataFrame) -> DataFrame:
    """Listings per leading Android version number (NULL when the text has none)."""
    return (
        catalog.filter(F.col("AndroidVer").isNotNull())
        .select(android_min_version("AndroidVer").alias("Min_Version"))
        .groupBy("Min_Version")
        .agg(F.count(F.lit(1)).alias("Listings"))
    )


def distinct_genre_set(genres_col: str = "Genres"):
    """Sorted distinct non-empty elements of a genre list."""
    return F.array_sort(F.array_distinct(F.filter(genres_col, lambda g: g != F.lit(""))))


def genre_pairs_per_listing(catalog: DataFrame) -> DataFrame:
    """One (Genre_A, Genre_B) row per unordered pair of distinct genres named by one listing."""
    sets = clean_apps(catalog).select(distinct_genre_set().alias("g"))
    pairs = F.flatten(
        F.transform(
            "g",
            lambda a, i: F.transform(
                F.slice("g", i + 2, F.size("g")),
                lambda b: F.struct(a.alias("Genre_A"), b.alias("Genre_B")),
            ),
        )
    )
    return sets.select(F.explode(pairs).alias("p")).select("p.Genre_A", "p.Genre_B")


def genre_pair_counts(catalog: DataFrame) -> DataFrame:
    """Listings naming each unordered pair of genres together."""
    return (
        genre_pairs_per_listing(catalog)
        .groupBy("Genre_A", "Genre_B")
        .agg(F.count(F.lit(1)).alias("Listings"))
    )


def category_genre_crosstab(catalog: DataFrame) -> DataFrame:
    """Listings per (category element, genre element) combination."""
    rows = clean_apps(catalog).select(F.explode("Category").alias("Category"), "Genres")
    return (
        rows.select("Category", F.explode("Genres").alias("Genre"))
        .groupBy("Category", "Genre")
        .agg(F.count(F.lit(1)).alias("Listings"))
    )


def top_apps_per_genre(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-rated distinct apps per genre, ties broken by reviews then name."""
    pairs = (
        clean_apps(catalog)
        .select(F.explode("Genres").alias("Genre"), "App", "Rating", "Reviews")
        .groupBy("Genre", "App")
        .agg(
            F.max(F.when(~F.isnan("Rating"), F.col("Rating"))).alias("Rating"),
            F.max("Reviews").alias("Reviews"),
        )
        .filter(F.col("Rating").isNotNull())
    )
    order = [F.col("Rating").desc(), F.col("Reviews").desc_nulls_last(), F.col("App").asc()]
    ranked = top_k_per_group(pairs, ["Genre"], order, k)
    return ranked.select("Genre", "Rank", "App", "Rating", "Reviews")


def catalog_latest_per_app(catalog: DataFrame) -> DataFrame:
    """One cleaned row per App: latest update, then most reviews, then smallest Category list.

    ``min_by`` over a struct key is an ordinary aggregate, so a heavily
    re-listed app is reduced map-side like any other group.
    """
    clean = clean_apps(catalog)
    cols = clean.columns
    newest_first = F.coalesce(-F.unix_micros("Last_Updated"), F.lit(2**63 - 1))
    most_reviews_first = F.coalesce(F.try_subtract(F.lit(0), F.col("Reviews")), F.lit(2**63 - 1))
    key = F.struct(newest_first, most_reviews_first, F.col("Category"))
    return (
        clean.groupBy("App")
        .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), key).alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in cols])
    )


def catalog_duplicate_apps(catalog: DataFrame) -> DataFrame:
    """Apps with two or more raw rows: rows, distinct rows (NULLs equal), distinct categories.

    Exact copies are collapsed by a first aggregation over all 13 columns, so
    the per-app step sees one row per distinct listing with its multiplicity.
    """
    distinct_rows = catalog.groupBy(*CATALOG_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        distinct_rows.groupBy("App")
        .agg(
            F.sum("_n").alias("Listings"),
            F.count(F.lit(1)).alias("Distinct_Listings"),
            F.count_distinct("Category").alias("Categories"),
        )
        .filter(F.col("Listings") >= 2)
    )
