"""The five catalogue jobs as file-to-file runs over exported CSV files.

Inputs are headered CSV files (or folders of them) in the store's export
layout; outputs replace the given folder. Catalogue and review files are
bound by position to all-text schemas and typed by :mod:`storelens.functions`,
exactly as the Parquet-table jobs do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import catalog as cat
from storelens.operators import enrich
from storelens.operators import reviews as rev
from storelens.schemas import CATALOG_SCHEMA, REVIEW_TEXT_SCHEMA
from storelens.sources.files import (
    read_csv_inferred,
    read_csv_typed,
    write_delimited,
    write_parquet_gzip,
)


def read_catalog_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    return read_csv_typed(spark, path, CATALOG_SCHEMA, **options)


def read_reviews_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    return read_csv_typed(spark, path, REVIEW_TEXT_SCHEMA, **options)


def app_sentiment_from_csv(spark: SparkSession, reviews_path: str, **options) -> DataFrame:
    """Per-app mean polarity of a review file read with header names and inferred types.

    Whatever type inference picks for the polarity column, its values are
    read back as text and typed by the number rule.
    """
    reviews = read_csv_inferred(spark, reviews_path, **options)
    return rev.app_sentiment(
        reviews.withColumn("Sentiment_Polarity", F.col("Sentiment_Polarity").cast("string"))
    )


def best_apps_to_text(
    spark: SparkSession, catalog_path: str, output: str, single_file: bool = False,
    replace: bool = False, **options,
) -> None:
    """Complete rows rated at least 4.0, best first, as headered §-separated text."""
    write_delimited(cat.best_apps(read_catalog_csv(spark, catalog_path, **options)), output,
                    single_file=single_file, replace=replace)


def clean_apps_from_csv(spark: SparkSession, catalog_path: str, **options) -> DataFrame:
    return cat.clean_apps(read_catalog_csv(spark, catalog_path, **options))


def apps_with_sentiment_to_parquet(
    spark: SparkSession, catalog_path: str, reviews_path: str, output: str,
    single_file: bool = False, replace: bool = False, **options,
) -> None:
    df = enrich.apps_with_sentiment(
        read_catalog_csv(spark, catalog_path, **options), read_reviews_csv(spark, reviews_path, **options)
    )
    write_parquet_gzip(df, output, single_file=single_file, replace=replace)


def genre_metrics_to_parquet(
    spark: SparkSession, catalog_path: str, reviews_path: str, output: str,
    single_file: bool = False, replace: bool = False, **options,
) -> None:
    df = enrich.genre_metrics(
        read_catalog_csv(spark, catalog_path, **options), read_reviews_csv(spark, reviews_path, **options)
    )
    write_parquet_gzip(df, output, single_file=single_file, replace=replace)
