"""Approximate and sampled reports as jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import approx
from storelens.plans.core import catalog_table, reviews_table


def approx_distinct_apps_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_apps_per_genre(catalog_table(spark, data_dir))


def approx_rating_quantiles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_rating_quantiles_by_genre(catalog_table(spark, data_dir))


def approx_top_reviewed_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_reviewed_apps(reviews_table(spark, data_dir))


def sample_reviews_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.sample_reviews_by_label(reviews_table(spark, data_dir))
