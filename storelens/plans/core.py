"""The five catalogue jobs and the stages they are built from.

``app_sentiment`` (per-app mean of every numeric polarity), ``best_apps``
(rated export), ``clean_apps`` (typed catalogue), ``apps_with_sentiment``
(enriched catalogue, gzip Parquet) and ``genre_metrics`` (per-genre rollup,
gzip Parquet), plus their intermediate stages as jobs of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from storelens.operators import catalog as cat
from storelens.operators import enrich
from storelens.operators import reviews as rev
from storelens.schemas import CATALOG_SCHEMA
from storelens.session import new_run_folder
from storelens.sources.files import read_delimited, write_delimited, write_parquet_gzip
from storelens.sources.tables import load_table


def catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "app_catalog")


def reviews_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "app_reviews")


def app_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.app_sentiment(reviews_table(spark, data_dir))


BEST_APPS_SCHEMA = StructType(
    [
        StructField(f.name, DoubleType(), True) if f.name == "Rating" else f
        for f in CATALOG_SCHEMA.fields
    ]
)


def best_apps(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    single_file: bool = False,
    min_rating: float = 4.0,
    replace: bool = False,
) -> DataFrame:
    """Export complete rows rated >= ``min_rating``, best first, as §-separated text.

    With ``single_file`` the folder holds one part file whose line order is the
    rating order; otherwise part files are written in parallel and their
    name order is the rating order. An existing ``output`` is replaced only
    with ``replace=True``. The table that is returned is sorted by a second key too, or
    all rows of a very common rating would be sorted by one task.
    """
    output = output or new_run_folder(spark, "best_apps")
    write_delimited(cat.best_apps(catalog_table(spark, data_dir), min_rating), output,
                    single_file=single_file, replace=replace)
    rows = read_delimited(spark, output, BEST_APPS_SCHEMA).withColumn("_row", F.monotonically_increasing_id())
    return rows.orderBy(F.desc("Rating"), "_row").drop("_row")


def clean_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.clean_apps(catalog_table(spark, data_dir))


def complete_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.complete_listings(catalog_table(spark, data_dir))


def non_void_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.non_void_reviews(reviews_table(spark, data_dir))


def reviewed_app_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.reviewed_app_sentiment(reviews_table(spark, data_dir))


def apps_with_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None, single_file: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Write the enriched catalogue as gzip Parquet and return it read back."""
    output = output or new_run_folder(spark, "apps_with_sentiment")
    df = enrich.apps_with_sentiment(catalog_table(spark, data_dir), reviews_table(spark, data_dir))
    write_parquet_gzip(df, output, single_file=single_file, replace=replace)
    return spark.read.parquet(output)


def genre_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None, single_file: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Write the per-genre rollup as gzip Parquet and return it read back."""
    output = output or new_run_folder(spark, "genre_metrics")
    df = enrich.genre_metrics(catalog_table(spark, data_dir), reviews_table(spark, data_dir))
    write_parquet_gzip(df, output, single_file=single_file, replace=replace)
    return spark.read.parquet(output)


def listing_size_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.listing_size_values(catalog_table(spark, data_dir))


def listing_update_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.listing_update_dates(catalog_table(spark, data_dir))


def listing_prices_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.listing_prices_eur(catalog_table(spark, data_dir))


def listing_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.listing_numeric_fields(catalog_table(spark, data_dir))


def listing_multivalue_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.listing_multivalue_fields(catalog_table(spark, data_dir))


def app_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.app_genre_rows(catalog_table(spark, data_dir))


def genre_app_sentiment_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.genre_app_sentiment_matches(
        catalog_table(spark, data_dir), reviews_table(spark, data_dir)
    )


def category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.category_metrics(catalog_table(spark, data_dir), reviews_table(spark, data_dir))


def genre_distinct_app_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.genre_distinct_app_metrics(
        catalog_table(spark, data_dir), reviews_table(spark, data_dir)
    )


def review_coverage_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.review_coverage_by_genre(
        catalog_table(spark, data_dir), reviews_table(spark, data_dir)
    )


def rating_sentiment_correlation_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.rating_sentiment_correlation_by_genre(
        catalog_table(spark, data_dir), reviews_table(spark, data_dir)
    )


def rating_sentiment_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.rating_sentiment_disagreement(
        catalog_table(spark, data_dir), reviews_table(spark, data_dir)
    )


def app_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.app_profile(catalog_table(spark, data_dir), reviews_table(spark, data_dir))
