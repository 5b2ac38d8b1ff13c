"""Physical-plan properties: native expressions only, no needless shuffles, pruned scans."""

import pytest

from storelens.operators import catalog as cat
from storelens.operators import enrich
from storelens.operators import reviews as rev
from tests.compare import rows_of
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark):
    d = data_dir("sf0.01")
    return spark.read.parquet(f"{d}/app_catalog.parquet"), spark.read.parquet(f"{d}/app_reviews.parquet")


def test_cleaning_is_one_pipelined_stage(tables):
    catalog, _ = tables
    plan = _plan(cat.clean_apps(catalog))
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)
    assert "WholeStageCodegen" in plan or "*(" in plan


@pytest.mark.parametrize(
    "build",
    [
        lambda c, r: rev.app_sentiment(r),
        lambda c, r: rev.reviewed_app_sentiment(r),
        lambda c, r: enrich.apps_with_sentiment(c, r),
        lambda c, r: enrich.genre_metrics(c, r),
        lambda c, r: cat.best_apps(c),
    ],
)
def test_core_jobs_stay_in_the_jvm(tables, build):
    catalog, reviews = tables
    plan = _plan(build(catalog, reviews))
    assert not any(node in plan for node in PYTHON_NODES)


def test_per_app_mean_reads_text_only_without_app(tables):
    _, reviews = tables
    df = rev.reviewed_app_sentiment(reviews)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    with_text = [s for s in scans if "Translated_Review" in s]
    assert with_text and all("IsNull(App)" in s for s in with_text)


def test_review_aggregate_combines_before_shuffle(tables):
    _, reviews = tables
    plan = _plan(rev.app_sentiment(reviews))
    assert "partial_avg" in plan


def test_results_do_not_depend_on_ansi_or_partitioning(spark, tables):
    catalog, reviews = tables

    def rows():
        return rows_of(enrich.genre_metrics(catalog, reviews))

    base = rows()
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert rows() == base
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    repartitioned = enrich.genre_metrics(catalog.repartition(5), reviews.repartition(7))
    assert rows_of(repartitioned) == base


def test_top_k_limits_each_task_before_the_shuffle(tables):
    from storelens.operators import metrics

    catalog, _ = tables
    plan = _plan(metrics.top_apps_per_genre(catalog))
    # Tree strings list parents first: what follows the ranking exchange runs before it.
    below = plan[plan.index("Exchange hashpartitioning(Genre"):]
    assert "WindowGroupLimit" in below and "Partial" in below


WRITING_OR_ITERATIVE = {
    "best_apps", "apps_with_sentiment", "genre_metrics", "catalog_latest_per_app",
    "review_quarantine", "catalog_quarantine", "genre_components",
}


def _report_jobs():
    import inspect

    from storelens.plans import catalog_reports, core, estimates, ingest

    for module in (core, catalog_reports, estimates, ingest):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "data_dir"] \
                    and name not in WRITING_OR_ITERATIVE and not name.endswith("_table"):
                yield name, fn


@pytest.mark.parametrize("name,job", list(_report_jobs()))
def test_every_report_plan_is_jvm_only(spark, name, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_rated_export_splits_a_hot_rating(spark):
    """A third of the rows share one rating; the sort's range partitions stay balanced."""
    from pyspark.sql import functions as F

    from storelens.schemas import CATALOG_COLUMNS

    # Made-up catalogue: 30,000 complete rows, 10,000 of them rated exactly 4.5.
    rows = spark.range(30000).select(
        *[
            (F.when(F.col("id") % 3 == 0, F.lit("4.5")).otherwise((F.lit(4.0) + (F.col("id") % 10) / 10).cast("string"))
             if c == "Rating" else F.concat(F.lit(c), F.col("id").cast("string"))).alias(c)
            for c in CATALOG_COLUMNS
        ]
    )
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        ranked = cat.best_apps(rows.repartition(8)).cache()
        sizes = [r[0] for r in ranked.groupBy(F.spark_partition_id()).count().select("count").collect()]
    finally:
        spark.conf.set(key, previous)
    assert sum(sizes) == 30000 and max(sizes) < 0.25 * 30000
    ratings = [r.Rating for r in ranked.select("Rating").collect()]
    ranked.unpersist()
    assert ratings == sorted(ratings, reverse=True)


def test_hot_app_listings_are_joined_by_several_tasks(spark):
    from pyspark.sql import functions as F

    from storelens.schemas import CATALOG_COLUMNS, REVIEW_COLUMNS

    n = 30000
    # Made-up tables: a third of all listings and half of all reviews belong to one app.
    app = F.when(F.col("id") % 3 == 0, F.lit("Hot App")).otherwise(F.concat(F.lit("app "), F.col("id").cast("string")))
    values = {"Rating": "4.1", "Reviews": "10", "Size": "1M", "Price": "0", "LastUpdated": "January 7, 2018",
              "Genres": "Tools", "Category": "TOOLS"}
    catalog = spark.range(n).select(
        *[(app if c == "App" else F.lit(values.get(c, "x"))).alias(c) for c in CATALOG_COLUMNS]
    )
    reviews = spark.range(n).select(
        *[(app if c == "App" else F.lit("0.5" if c.startswith("Sentiment_") else "ok")).alias(c) for c in REVIEW_COLUMNS]
    )
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = enrich.apps_with_sentiment(catalog, reviews)
        assert "SortMergeJoin" in _plan(joined)
        per_task = joined.groupBy(F.spark_partition_id()).agg(
            F.count("Average_Sentiment_Polarity"), F.count(F.lit(1)).alias("rows")
        )
        sizes = [r.rows for r in per_task.collect()]
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert sum(sizes) == n
    assert max(sizes) < 0.25 * n
