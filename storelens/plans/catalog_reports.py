"""Catalogue and review reports as jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import graph, history, metrics, quality, review_stats, trends
from storelens.plans.core import catalog_table, reviews_table
from storelens.session import new_run_folder
from storelens.sources.files import write_mode
from storelens.sources.tables import load_table


def type_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.type_metrics(catalog_table(spark, data_dir))


def content_rating_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.content_rating_metrics(catalog_table(spark, data_dir))


def install_tier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.install_tier_metrics(catalog_table(spark, data_dir))


def paid_genre_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.paid_genre_prices(catalog_table(spark, data_dir))


def monthly_update_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.monthly_update_activity(catalog_table(spark, data_dir))


def stale_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.stale_listings(catalog_table(spark, data_dir))


def genre_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.genre_rating_histogram(catalog_table(spark, data_dir))


def min_android_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.min_android_version_counts(catalog_table(spark, data_dir))


def genre_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.genre_pair_counts(catalog_table(spark, data_dir))


def category_genre_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.category_genre_crosstab(catalog_table(spark, data_dir))


def top_apps_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.top_apps_per_genre(catalog_table(spark, data_dir))


def catalog_latest_per_app(
    spark: SparkSession, data_dir: str, output: str | None = None, replace: bool = False
) -> DataFrame:
    """Write the one-row-per-app catalogue as a Parquet table and read it back.

    ``replace=True`` replaces the previous version of the table at ``output``.
    """
    output = output or new_run_folder(spark, "catalog_latest_per_app")
    metrics.catalog_latest_per_app(catalog_table(spark, data_dir)).write.mode(
        write_mode(replace)
    ).parquet(output)
    return spark.read.parquet(output)


def catalog_duplicate_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.catalog_duplicate_apps(catalog_table(spark, data_dir))


def genre_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.genre_components(catalog_table(spark, data_dir))


def app_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_stats.app_review_counts(reviews_table(spark, data_dir))


def review_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_stats.review_label_counts(reviews_table(spark, data_dir))


def duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_stats.duplicate_reviews(reviews_table(spark, data_dir))


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_stats.orphan_reviews(reviews_table(spark, data_dir), catalog_table(spark, data_dir))


def unreviewed_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_stats.unreviewed_apps(catalog_table(spark, data_dir), reviews_table(spark, data_dir))


def app_review_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_stats.app_review_length_stats(reviews_table(spark, data_dir))


def review_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_stats.review_word_frequencies(reviews_table(spark, data_dir))


def _write_quarantine(judged: DataFrame, accepted: Column, output: str, replace: bool) -> DataFrame:
    """Writes ``judged`` in one pass to ``output/rows=accepted`` and ``output/rows=quarantined``; reads both back."""
    rows = F.when(accepted, "accepted").otherwise("quarantined")
    judged.withColumn("rows", rows).write.mode(write_mode(replace)).partitionBy("rows").parquet(output)
    return judged.sparkSession.read.parquet(output).drop("rows")


def review_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None, replace: bool = False
) -> DataFrame:
    """Write valid review rows and all others, with their Status, to two folders; return all of them."""
    judged = quality.review_quarantine(reviews_table(spark, data_dir))
    return _write_quarantine(
        judged, F.col("Status") == "valid", output or new_run_folder(spark, "review_quarantine"), replace
    )


def catalog_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None, replace: bool = False
) -> DataFrame:
    """Write good catalogue rows and all others, with the first rule they break, to two folders; return all of them."""
    judged = quality.catalog_quarantine(catalog_table(spark, data_dir))
    return _write_quarantine(
        judged, F.col("Reason") == "ok", output or new_run_folder(spark, "catalog_quarantine"), replace
    )


def catalog_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.catalog_validation_report(catalog_table(spark, data_dir))


def genre_monthly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre and posting month of the review feed: events, apps and mean polarity."""
    return trends.genre_monthly_sentiment(
        load_table(spark, data_dir, "review_feed"), catalog_table(spark, data_dir)
    )


def genre_review_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: labelled review rows of its apps and the share that is negative."""
    return trends.genre_review_labels(catalog_table(spark, data_dir), reviews_table(spark, data_dir))


def catalog_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app, the fields that changed between consecutive distinct dated listings."""
    return history.catalog_change_log(catalog_table(spark, data_dir))
