"""Model jobs: held-out separation and quality on held-out rows."""

import collections
import math
import statistics

import pytest

from storelens.plans import learning
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_sentiment_classifier_beats_majority(spark, folder):
    rows = learning.sentiment_label_model(spark, folder).collect()
    assert rows
    assert {r.Predicted for r in rows} <= {"Positive", "Negative", "Neutral"}
    accuracy = sum(r.Sentiment == r.Predicted for r in rows) / len(rows)
    majority = max(collections.Counter(r.Sentiment for r in rows).values()) / len(rows)
    assert accuracy >= 0.70 and accuracy > majority


def test_held_out_texts_are_not_trained_on(spark, folder):
    from pyspark.sql import functions as F

    from storelens.models.review_text import held_out

    reviews = spark.read.parquet(f"{folder}/app_reviews.parquet").filter(F.col("Translated_Review").isNotNull())
    texts = reviews.select("Translated_Review").distinct()
    held = texts.filter(held_out(F.col("Translated_Review"))).count()
    assert held >= 0.10 * texts.count()
    out = learning.sentiment_label_model(spark, folder).select("Translated_Review").distinct()
    assert out.filter(~held_out(F.col("Translated_Review"))).count() == 0


def test_polarity_regression_error(spark, folder):
    rows = learning.polarity_regression_model(spark, folder).collect()
    assert rows and all(-1.0 <= r.Predicted <= 1.0 for r in rows)
    rmse = math.sqrt(sum((r.Polarity - r.Predicted) ** 2 for r in rows) / len(rows))
    assert rmse < 0.9 * statistics.pstdev(r.Polarity for r in rows)


def test_rating_prediction_in_star_range(spark, folder):
    rows = learning.rating_prediction_model(spark, folder).collect()
    assert rows and all(1.0 <= r.Predicted <= 5.0 for r in rows)


def test_clusters_cover_every_app_once(spark, folder):
    df = learning.app_clusters(spark, folder)
    rows = df.collect()
    apps = [r.App for r in rows]
    assert len(apps) == len(set(apps))
    catalog = spark.read.parquet(f"{folder}/app_catalog.parquet").na.drop()
    assert set(apps) == {r.App for r in catalog.select("App").distinct().collect()}
    assert len({r.Cluster for r in rows}) > 1


def test_topics_assign_every_written_review(spark, folder):
    from pyspark.sql import functions as F

    df = learning.review_topics(spark, folder)
    reviews = spark.read.parquet(f"{folder}/app_reviews.parquet")
    written = reviews.filter(F.col("Translated_Review").isNotNull() & (F.col("Translated_Review") != "nan"))
    assert df.count() == written.count()
    known = df.filter("Topic IS NOT NULL")
    assert known.filter((F.col("Topic_Weight") <= 0) | (F.size("Topic_Terms") == 0)).count() == 0
    assert df.filter("Topic IS NULL AND (Topic_Weight IS NOT NULL OR Topic_Terms IS NOT NULL)").count() == 0
    assert known.count() > 0.9 * df.count()


def test_clusters_are_a_k_means_fixpoint(spark, folder):
    """Recomputed in NumPy: almost every app is nearest to the mean of its own cluster."""
    import numpy as np

    rows = learning.app_clusters(spark, folder).collect()
    x = np.array([[r.Rating, r.Log_Reviews, r.Size, r.Price_EUR, r.Log_Installs] for r in rows], dtype=float)
    labels = np.array([r.Cluster for r in rows])
    std = x.std(axis=0, ddof=1)
    z = (x - x.mean(axis=0)) / np.where(std > 0, std, 1.0)
    ids = sorted(set(labels))
    centres = np.array([z[labels == c].mean(axis=0) for c in ids])
    nearest = np.array(ids)[np.argmin(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)]
    assert (nearest == labels).mean() >= 0.98


def test_other_models_report_only_held_out_rows(spark, folder):
    from pyspark.sql import functions as F

    from storelens.models.review_text import held_out

    polarity = learning.polarity_regression_model(spark, folder)
    assert polarity.filter(~held_out(F.col("Translated_Review"))).count() == 0
    ratings = learning.rating_prediction_model(spark, folder)
    assert ratings.count() > 0 and ratings.filter(~held_out(F.col("App"))).count() == 0


def test_rating_prediction_follows_a_signal(spark):
    """Made-up listings whose rating grows with their size."""
    from storelens.models.catalog import rating_prediction_model
    from storelens.schemas import CATALOG_COLUMNS, REVIEW_COLUMNS

    listing = {c: "x" for c in CATALOG_COLUMNS} | {"Reviews": "10", "Installs": "100+", "Price": "0", "LastUpdated": "January 7, 2018"}
    rows = [listing | {"App": f"app {i}", "Size": f"{i % 90 + 1}M", "Rating": str(round(1 + 4 * (i % 90) / 90, 2))} for i in range(600)]
    catalog = spark.createDataFrame([tuple(r[c] for c in CATALOG_COLUMNS) for r in rows], ", ".join(f"`{c}` string" for c in CATALOG_COLUMNS))
    reviews = spark.createDataFrame([("app 1", "good", "Positive", "0.5", "0.5")], ", ".join(f"`{c}` string" for c in REVIEW_COLUMNS))
    found = rating_prediction_model(catalog, reviews).collect()
    rmse = math.sqrt(sum((r.Rating - r.Predicted) ** 2 for r in found) / len(found))
    assert len(found) > 30 and rmse < 0.3 * statistics.pstdev(r.Rating for r in found)


def test_preparing_a_training_set_starts_no_job(spark):
    from storelens.models import training_set

    context = spark.sparkContext
    context.setJobGroup("prepare", "training set")
    try:
        prepared = training_set(spark.range(100).selectExpr("id % 7 AS k").groupBy("k").count())
        assert not context.statusTracker().getJobIdsForGroup("prepare")
        prepared.unpersist()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


def test_topics_of_invented_words_are_found(spark):
    """Texts made up of one of two word lists each; the topics part the lists, however the texts are dealt out."""
    import numpy as np
    from pyspark.ml.linalg import Vectors

    from storelens.models.topics import digamma, fit_topics, main_topic

    assert np.allclose(digamma(np.array([1.0, 0.1])), [-0.5772156649, -10.4237549404])
    rng = np.random.default_rng(5)
    rows = [(n, Vectors.sparse(20, {int(w): 2.0 for w in rng.choice(10, 6, replace=False) + 10 * (n % 2)})) for n in range(400)]
    texts = spark.createDataFrame([*rows, (400, Vectors.sparse(20, {}))], ["n", "features"])
    models = [fit_topics(texts.repartition(parts).select("features"), 20, 2, passes=5) for parts in (1, 5)]
    assert np.allclose(models[0].words, models[1].words)
    found = {r.n: r.main for r in texts.select("n", main_topic(models[0], texts.features).alias("main")).collect()}
    assert found[400].topic is None and found[400].weight is None
    assert {found[n].topic for n in range(0, 400, 2)} != {found[n].topic for n in range(1, 400, 2)}
    assert len({(n % 2, found[n].topic) for n in range(400)}) == 2
