"""Approximate aggregates and sampling with bounded memory per group.

Sketch aggregates are mergeable: each task builds a partial sketch of its
rows and only the sketches are shuffled, so memory per group is fixed by the
sketch size, not by the group size.

* Distinct apps per genre: a theta sketch with ``2**lg_entries`` nominal
  entries. It is exact while a genre has fewer distinct apps than that and
  has a relative standard error of about ``1/sqrt(2**lg_entries)`` beyond.
* Rating quartiles: ``percentile_approx`` (Greenwald-Khanna), whose returned
  values are ratings present in the group with rank error at most
  ``n / accuracy``.
* Most-reviewed apps: plain counts, which partial aggregation keeps small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.numbers import is_finite
from storelens.operators.enrich import app_genre_rows
from storelens.schemas import SENTIMENT_LABELS


def approx_distinct_apps_per_genre(catalog: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Per genre: exact genre-row count and a theta-sketch estimate of distinct apps."""
    return app_genre_rows(catalog).groupBy("Genre").agg(
        F.count(F.lit(1)).alias("Listings"),
        F.theta_sketch_estimate(F.theta_sketch_agg("App", lg_entries)).cast("double").alias("Apps_Estimate"),
    )


def approx_rating_quantiles_by_genre(catalog: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per genre over finite ratings: count and approximate quartiles."""
    rows = app_genre_rows(catalog).filter(is_finite("Rating"))
    q = F.percentile_approx("Rating", [0.25, 0.5, 0.75], accuracy)
    return (
        rows.groupBy("Genre")
        .agg(F.count(F.lit(1)).alias("Listings"), q.alias("_q"))
        .select(
            "Genre",
            "Listings",
            F.col("_q")[0].alias("P25"),
            F.col("_q")[1].alias("P50"),
            F.col("_q")[2].alias("P75"),
        )
    )


def approx_top_reviewed_apps(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` apps with the most review rows; of equal ones, the first by name.

    Each task counts its own rows per app before the shuffle, so the counts are
    exact at the price of one row per app and task, however even they are.
    """
    counts = reviews.groupBy("App").agg(F.count(F.lit(1)).cast("double").alias("Estimated_Rows"))
    top = counts.orderBy(F.desc("Estimated_Rows"), "App").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("Estimated_Rows"), "App"))
    return top.select(rank.alias("Rank"), "App", "Estimated_Rows")


def sample_reviews_by_label(reviews: DataFrame, fraction: float = 0.05, seed: int = 17) -> DataFrame:
    """Each labelled review row drawn independently with the same probability per label.

    A row is drawn by a hash of ``seed`` and its place in the input files, so the
    same seed gives the same sample however the files are split into tasks.
    ``reviews`` must come straight from files.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    drawn = F.pmod(place, F.lit(10**6)) < fraction * 10**6
    return reviews.filter(F.col("Sentiment").isin(*SENTIMENT_LABELS) & drawn)
