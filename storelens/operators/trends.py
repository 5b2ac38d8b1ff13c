"""Review sentiment per genre of the cleaned catalogue: over time from the feed, and by label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.numbers import parse_number
from storelens.operators.catalog import clean_apps
from storelens.operators.review_stats import review_label_counts
from storelens.operators.reviews import readable_row


def genre_monthly_sentiment(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per genre and posting month: feed events, reviewed apps and mean event polarity.

    Feed deliveries are de-duplicated by ``feed_id`` and events with an
    unreadable number are dropped (the typed-read rule). Events are first
    reduced to one row per (App, Month) holding a polarity sum and count, so
    a hot app is collapsed before the join; each app counts once per genre
    however often it is listed.
    """
    events = feed.filter(readable_row(feed)).dropDuplicates(["feed_id"]).select(
        "App",
        F.trunc(F.to_date("posted_at"), "month").alias("Month"),
        parse_number("Sentiment_Polarity").alias("_pol"),
    )
    per_app_month = events.groupBy("App", "Month").agg(
        F.count(F.lit(1)).alias("_events"),
        F.sum("_pol").alias("_sum"),
        F.count("_pol").alias("_n"),
    )
    genres = clean_apps(catalog).select("App", F.explode("Genres").alias("Genre")).distinct()
    per_genre = per_app_month.join(genres, "App", "inner").groupBy("Genre", "Month").agg(
        F.sum("_events").alias("Events"),
        F.count(F.lit(1)).alias("Apps"),
        F.sum("_sum").alias("_sum"),
        F.sum("_n").alias("_n"),
    )
    return per_genre.select(
        "Genre",
        "Month",
        "Events",
        "Apps",
        F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias("Average_Sentiment_Polarity"),
    )


def genre_review_labels(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per genre: labelled review rows of its distinct cleaned-catalogue apps, and the negative share.

    Labels are counted per app in one aggregation over the review table and
    listings are reduced to distinct (Genre, App) pairs, both with map-side
    partial aggregation, before they are joined by App; each pair counts
    once however often the app is listed.
    """
    labels = ["Positive", "Negative", "Neutral"]
    per_app = review_label_counts(reviews).select("App", *labels)
    pairs = clean_apps(catalog).select(F.explode("Genres").alias("Genre"), "App").distinct()
    totals = (
        pairs.join(per_app, "App", "inner")
        .groupBy("Genre")
        .agg(F.count(F.lit(1)).alias("Apps"), *[F.sum(c).alias(c) for c in labels])
    )
    labelled = F.col("Positive") + F.col("Negative") + F.col("Neutral")
    return totals.select(
        "Genre",
        "Apps",
        *labels,
        F.when(labelled > 0, F.col("Negative") / labelled).alias("Negative_Share"),
    )
