"""Review-side operators: the typed read and the per-app sentiment means.

Two different per-app means exist and must not be merged:

* ``app_sentiment`` averages every numeric polarity of every review row;
  a row with a broken subjectivity still counts, and an app whose reviews
  carry no numeric polarity keeps a row with a NULL mean.
* ``reviewed_app_sentiment`` first applies the typed read of the review file
  (``non_void_reviews``): a row with any unreadable number is voided as a
  whole, so placeholder rows (text ``nan``) disappear, and an app whose rows
  were all voided has no row at all.

Both are single hash aggregations keyed by App; Spark's partial (map-side)
aggregation collapses a hot app to one row per input partition before the
shuffle, so a third of all rows on one app does not land on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.numbers import is_readable_number, parse_number
from storelens.schemas import REVIEW_COLUMNS, REVIEW_NUMBER_COLUMNS


def app_sentiment(reviews: DataFrame) -> DataFrame:
    """Mean numeric polarity per App over all review rows; every App keeps a row."""
    return reviews.groupBy("App").agg(
        F.avg(parse_number("Sentiment_Polarity")).alias("Average_Sentiment_Polarity")
    )


def readable_row(df: DataFrame):
    """True when both sentiment numbers are NULL or readable by the number rule."""
    cond = None
    for name in REVIEW_NUMBER_COLUMNS:
        ok = F.col(name).isNull() | is_readable_number(name)
        cond = ok if cond is None else cond & ok
    return cond


def non_void_reviews(reviews: DataFrame) -> DataFrame:
    """Review rows that survive the typed read, numbers as doubles.

    A row whose polarity or subjectivity is non-NULL but unreadable is
    voided; rows whose five columns are all NULL are removed.
    """
    typed = reviews.filter(readable_row(reviews)).select(
        *[
            parse_number(c).alias(c) if c in REVIEW_NUMBER_COLUMNS else F.col(c)
            for c in REVIEW_COLUMNS
        ]
    )
    return typed.na.drop(how="all", subset=list(REVIEW_COLUMNS))


def mean_polarity_by_app(typed_reviews: DataFrame) -> DataFrame:
    """Mean of the typed polarity per App (NULLs skipped, NaN propagates)."""
    return typed_reviews.groupBy("App").agg(
        F.avg("Sentiment_Polarity").alias("Average_Sentiment_Polarity")
    )


def reviewed_app_sentiment(reviews: DataFrame) -> DataFrame:
    """Per-app mean polarity over the rows that survive the typed read.

    The all-NULL rule can only remove a row whose App is NULL, so rows with
    an App are read as (App, polarity, subjectivity) alone and the wide
    review-text column is read only for rows without one; Parquet row-group
    statistics skip every row group that has no NULL App.
    """
    keyed = reviews.filter(F.col("App").isNotNull())
    kept = keyed.filter(readable_row(keyed)).select(
        "App", parse_number("Sentiment_Polarity").alias("Sentiment_Polarity")
    )
    unkeyed = non_void_reviews(reviews.filter(F.col("App").isNull())).select(
        "App", "Sentiment_Polarity"
    )
    return mean_polarity_by_app(kept.unionByName(unkeyed))

