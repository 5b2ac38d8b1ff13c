"""Model-training jobs over a data folder; each returns its held-out predictions or assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.models import catalog as catalog_models
from storelens.models import review_text
from storelens.plans.core import catalog_table, reviews_table


def sentiment_label_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_text.sentiment_label_model(reviews_table(spark, data_dir))


def polarity_regression_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_text.polarity_regression_model(reviews_table(spark, data_dir))


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_text.review_topics(reviews_table(spark, data_dir))


def rating_prediction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_models.rating_prediction_model(catalog_table(spark, data_dir), reviews_table(spark, data_dir))


def app_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_models.app_clusters(catalog_table(spark, data_dir))
