"""Jobs that look for something to act on: complaints, charts, updates, wrong names and broken exports."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import feed_reports, names, reconciliation, releases, review_words, similarity, turning_points
from storelens.plans.core import catalog_table, reviews_table
from storelens.schemas import CATALOG_COLUMNS, REVIEW_COLUMNS
from storelens.session import new_run_folder
from storelens.sources.csv_audit import csv_load_audit as audit_lines
from storelens.sources.files import write_mode
from storelens.sources.tables import load_table

EXPORT_LAYOUTS = {"apps/": CATALOG_COLUMNS, "reviews/": REVIEW_COLUMNS}


def feed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "review_feed")


def similar_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every reviewed app, the five apps whose reviews are worded most alike."""
    return similarity.similar_apps(reviews_table(spark, data_dir))


def weekly_review_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty most reviewed apps of each week, each with its place in the week before."""
    return feed_reports.weekly_review_chart(feed_table(spark, data_dir))


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exported CSV file: its header, records, records of the wrong length, and lost lines."""
    return audit_lines(load_table(spark, data_dir, "raw_csv_lines"), EXPORT_LAYOUTS)


def _write_repair(rows: DataFrame, report: DataFrame, output: str, replace: bool) -> DataFrame:
    """Writes the report to ``output/report`` and the corrected table to ``output/repaired``; returns the report."""
    place = posixpath.join(output, "report")
    report.write.mode(write_mode(replace)).parquet(place)
    report = rows.sparkSession.read.parquet(place)
    names.repaired(rows, report).write.mode(write_mode(replace)).parquet(posixpath.join(output, "repaired"))
    return report


def orphan_review_repairs(spark: SparkSession, data_dir: str, output: str | None = None, replace: bool = False) -> DataFrame:
    """Write all reviews with names corrected that miss the catalogue by case or blanks; return what was found for each name."""
    reviews = reviews_table(spark, data_dir)
    report = names.orphan_review_repairs(reviews, catalog_table(spark, data_dir))
    return _write_repair(reviews, report, output or new_run_folder(spark, "orphan_review_repairs"), replace)


def release_name_corrections(spark: SparkSession, data_dir: str, output: str | None = None, replace: bool = False) -> DataFrame:
    """Write the release log with misspelt names corrected; return what was found for each name."""
    releases = load_table(spark, data_dir, "app_releases")
    report = names.release_name_corrections(releases, catalog_table(spark, data_dir))
    return _write_repair(releases, report, output or new_run_folder(spark, "release_name_corrections"), replace)


def update_sentiment_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app, mean review polarity before and since its latest catalogue update."""
    return feed_reports.update_sentiment_shift(catalog_table(spark, data_dir), feed_table(spark, data_dir))


def genre_complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre, the words that go with negative reviews."""
    return review_words.genre_complaint_words(catalog_table(spark, data_dir), reviews_table(spark, data_dir))


def typical_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app, the one praise and the one complaint that best stand for all the others."""
    return review_words.typical_reviews(reviews_table(spark, data_dir))


def release_reception(spark: SparkSession, data_dir: str, output: str | None = None, replace: bool = False) -> DataFrame:
    """Write every feed event with the release it belongs to; return how each release was received."""
    output = output or new_run_folder(spark, "release_reception")
    log = load_table(spark, data_dir, "app_releases")
    releases.events_with_release(log, feed_table(spark, data_dir)).write.mode(write_mode(replace)).parquet(output)
    return releases.release_reception(log, spark.read.parquet(output))


def feed_archive_reconciliation(spark: SparkSession, data_dir: str, output: str | None = None, replace: bool = False) -> DataFrame:
    """Write what the archive needs to agree with the feed to ``output/repairs``; return every difference."""
    output = output or new_run_folder(spark, "feed_archive_reconciliation")
    archive, feed = load_table(spark, data_dir, "review_archive"), feed_table(spark, data_dir)
    place = posixpath.join(output, "report")
    reconciliation.feed_archive_reconciliation(archive, feed).write.mode(write_mode(replace)).parquet(place)
    report = spark.read.parquet(place)
    repairs = reconciliation.archive_repairs(archive, feed, report)
    repairs.write.mode(write_mode(replace)).parquet(posixpath.join(output, "repairs"))
    return report


def rating_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app, the periods between the days on which its star ratings turned."""
    return turning_points.rating_turning_points(load_table(spark, data_dir, "star_ratings"))
