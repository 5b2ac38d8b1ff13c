"""Catalogue listings joined to per-app review sentiment, and the genre rollups.

Every join here is an equi-join on the exact App text against a table that
holds one row per app (the review side is always aggregated first), so join
output never exceeds the catalogue side. No side is force-broadcast; the
per-app table grows with the catalogue, so Spark's size statistics choose
between broadcast and sort-merge.

One app may hold a large share of the listings. Rollups therefore reduce
the catalogue side to one row per (genre, app) with map-side partial
aggregation before joining, and joins whose output is listing-level spread
the listings of the heaviest apps over many tasks (:func:`hot_lookup_join`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.numbers import is_finite, parse_number
from storelens.operators.catalog import clean_apps
from storelens.operators.joins import SALT, hot_lookup_join, hot_salted, scan_position
from storelens.operators.reviews import readable_row, reviewed_app_sentiment


def enrich_left(left: DataFrame, right: DataFrame, key: str = "App", counted: DataFrame | None = None) -> DataFrame:
    """Left outer equi-join in SQL with USING semantics: key first, then left, then right.

    ``right`` holds one row per key; the left rows of the heaviest keys are
    spread over many tasks by a salt that both sides share. ``left`` must
    come straight from a file scan: the salt is the row's position there,
    which also splits large groups of identical rows. ``counted`` is the raw table
    in which to look for the heaviest keys, so that only its ``key`` is read for that.
    """
    spark = left.sparkSession
    salted, spread = hot_salted(left, right, key, salt_by=scan_position(), counted=counted)
    joined = spark.sql(
        f"SELECT * FROM {{left}} LEFT OUTER JOIN {{right}} USING (`{key}`, `{SALT}`)",
        left=salted,
        right=spread,
    )
    return joined.drop(SALT)


def apps_with_sentiment(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every cleaned listing with its app's mean surviving polarity as the last column."""
    return enrich_left(clean_apps(catalog), reviewed_app_sentiment(reviews), "App", counted=catalog)


def app_genre_rows(catalog: DataFrame) -> DataFrame:
    """One (Genre, App, Rating) row per genre element of each cleaned listing."""
    return clean_apps(catalog).select(
        F.explode("Genres").alias("Genre"), "App", "Rating"
    )


def genre_app_sentiment_matches(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """Genre rows of cleaned listings whose app has surviving reviews, with its mean polarity.

    Listings are joined before their genre lists are exploded, so the join
    moves one row per listing rather than one per (listing, genre).
    """
    listings = clean_apps(catalog).select("App", "Genres", "Rating")
    matched = hot_lookup_join(
        listings, reviewed_app_sentiment(reviews), "App", "inner", salt_by=scan_position(), counted=catalog
    )
    return matched.select(
        F.explode("Genres").alias("Genre"), "App", "Rating", "Average_Sentiment_Polarity"
    )


def listing_pairs(catalog: DataFrame, list_column: str, name: str) -> DataFrame:
    """Per (list element, App) of the cleaned listings: rows, rating sum and non-NULL rating count.

    This is the catalogue side of the rollups, reduced map-side before any
    shuffle: a heavily listed app becomes one row per element.
    """
    return (
        clean_apps(catalog)
        .select(F.explode(list_column).alias(name), "App", "Rating")
        .groupBy(name, "App")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("Rating").alias("_rating_sum"),
            F.count("Rating").alias("_rating_n"),
        )
    )


def rollup_pairs(pairs: DataFrame, per_app: DataFrame, name: str) -> DataFrame:
    """Count, mean rating and mean per-app polarity per element, over pairs whose app is in ``per_app``.

    Means are weighted by listing rows, so they equal plain means over the
    joined listing rows: NULLs are skipped, one NaN makes a mean NaN.
    """
    joined = pairs.join(per_app, "App", "inner")
    polarity = F.col("Average_Sentiment_Polarity")
    rated = F.sum("_rating_n")
    with_polarity = F.sum(F.when(polarity.isNotNull(), F.col("_n")))
    return joined.groupBy(name).agg(
        F.sum("_n").alias("Count"),
        F.when(rated > 0, F.sum("_rating_sum") / rated).alias("Average_Rating"),
        F.when(with_polarity > 0, F.sum(F.col("_n") * polarity) / with_polarity).alias(
            "Average_Sentiment_Polarity"
        ),
    )


def genre_metrics(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per genre over listings with reviewed apps: joined rows, mean rating, mean app polarity.

    Count counts joined listing rows (repeated listings each count), and the
    polarity is the unweighted mean of the per-app means. One NaN rating
    makes the genre's mean rating NaN; nothing is rounded.
    """
    return rollup_pairs(listing_pairs(catalog, "Genres", "Genre"), reviewed_app_sentiment(reviews), "Genre")


def category_metrics(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """The genre rollup per store category element instead of per genre."""
    return rollup_pairs(
        listing_pairs(catalog, "Category", "Category"), reviewed_app_sentiment(reviews), "Category"
    )


def genre_distinct_app_metrics(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per genre: joined listing rows next to distinct reviewed apps among them.

    Built on the (Genre, App) pairs of :func:`listing_pairs`: rows are the
    summed listing counts and apps the number of pairs, so no distinct count
    and no listing-level join is needed.
    """
    reviewed = reviewed_app_sentiment(reviews).select("App")
    return (
        listing_pairs(catalog, "Genres", "Genre")
        .join(reviewed, "App", "inner")
        .groupBy("Genre")
        .agg(F.sum("_n").alias("Rows"), F.count(F.lit(1)).alias("Apps"))
    )


def review_coverage_by_genre(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """Share of each genre's distinct cleaned apps that have surviving reviews.

    Genre rows are reduced to distinct (Genre, App) pairs map-side first, so
    the join to the per-app table moves one row per pair.
    """
    pairs = app_genre_rows(catalog).select("Genre", "App").distinct()
    reviewed = reviewed_app_sentiment(reviews).select("App", F.lit(1).alias("_reviewed"))
    return (
        pairs.join(reviewed, "App", "left")
        .groupBy("Genre")
        .agg(
            F.count(F.lit(1)).alias("Apps"),
            F.count("_reviewed").alias("Reviewed_Apps"),
        )
        .withColumn("Coverage", F.col("Reviewed_Apps") / F.col("Apps"))
    )


def rating_sentiment_correlation_by_genre(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per genre, sample Pearson correlation of listing rating and app mean polarity.

    Only pairs with both values finite count; the correlation is NULL below
    two pairs or when either variance is zero.
    """
    rows = genre_app_sentiment_matches(catalog, reviews).filter(
        is_finite("Rating") & is_finite("Average_Sentiment_Polarity")
    )
    stats = rows.groupBy("Genre").agg(
        F.count(F.lit(1)).alias("Pairs"),
        F.var_samp("Rating").alias("_vr"),
        F.var_samp("Average_Sentiment_Polarity").alias("_vp"),
        F.covar_samp("Rating", "Average_Sentiment_Polarity").alias("_cov"),
    )
    defined = (F.col("Pairs") >= 2) & (F.col("_vr") > 0) & (F.col("_vp") > 0)
    corr = F.try_divide(F.col("_cov"), F.sqrt(F.col("_vr") * F.col("_vp")))
    return stats.select("Genre", "Pairs", F.when(defined, corr).alias("Correlation"))


def _best_finite(c: str):
    return F.max(F.when(is_finite(c), F.col(c)))


def rating_sentiment_disagreement(
    catalog: DataFrame, reviews: DataFrame, min_rating: float = 4.5, max_polarity: float = 0.0
) -> DataFrame:
    """Apps rated at least ``min_rating`` whose finite mean polarity is below ``max_polarity``.

    The polarity filter runs on the per-app table before the join, so only
    negative-leaning apps are shuffled against the catalogue.
    """
    negative = reviewed_app_sentiment(reviews).filter(
        is_finite("Average_Sentiment_Polarity")
        & (F.col("Average_Sentiment_Polarity") < F.lit(max_polarity))
    )
    best = clean_apps(catalog).groupBy("App").agg(_best_finite("Rating").alias("Best_Rating"))
    return (
        best.filter(F.col("Best_Rating") >= F.lit(min_rating))
        .join(negative, "App", "inner")
        .select("App", "Best_Rating", "Average_Sentiment_Polarity")
    )


def app_profile(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per cleaned-catalogue app: listings, best finite rating, genres, review volume, mean polarity.

    Review rows are counted and averaged per app in one pass over the review
    table (conditional aggregates), then joined once to the per-app
    catalogue summary.
    """
    per_app = clean_apps(catalog).groupBy("App").agg(
        F.count(F.lit(1)).alias("Listings"),
        _best_finite("Rating").alias("Best_Rating"),
        # collect_set keeps one copy of each distinct genre list per app, so the
        # collected state is bounded by the app's distinct lists, not its rows.
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("Genres")))).alias("Genres"),
    )
    # Only catalogue apps (never a NULL App) are reported, so the typed read's
    # all-NULL rule cannot apply here and the review text is never read.
    kept = readable_row(reviews)
    review_side = reviews.groupBy("App").agg(
        F.count(F.lit(1)).alias("Review_Rows"),
        F.avg(F.when(kept, parse_number("Sentiment_Polarity"))).alias("Average_Sentiment_Polarity"),
    )
    joined = per_app.join(review_side, "App", "left")
    return joined.select(
        "App",
        "Listings",
        "Best_Rating",
        "Genres",
        F.coalesce(F.col("Review_Rows"), F.lit(0)).alias("Review_Rows"),
        "Average_Sentiment_Polarity",
    )
