"""Approximate reports against exact counts, within their stated error bounds."""

import math

import pytest

from storelens.plans import estimates
from storelens.plans.core_sql import APP_GENRE_ROWS_SQL
from tests.compare import duck
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_apps_estimate(spark, folder):
    d = data_dir(folder)
    exact = dict(
        (g, (n, a))
        for g, n, a in duck(d)
        .sql(f"SELECT Genre, count(*), count(DISTINCT App) FROM ({APP_GENRE_ROWS_SQL}) GROUP BY Genre")
        .fetchall()
    )
    got = estimates.approx_distinct_apps_per_genre(spark, d).collect()
    assert {r.Genre for r in got} == set(exact)
    for r in got:
        n, apps = exact[r.Genre]
        assert r.Listings == n
        if apps < 100:
            assert r.Apps_Estimate == apps
        else:
            assert abs(r.Apps_Estimate - apps) <= 0.05 * apps


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_rating_quartiles_rank_error(spark, folder):
    d = data_dir(folder)
    rows = duck(d).sql(
        f"SELECT Genre, Rating FROM ({APP_GENRE_ROWS_SQL}) WHERE isfinite(Rating)"
    ).fetchall()
    by_genre = {}
    for g, r in rows:
        by_genre.setdefault(g, []).append(r)
    got = estimates.approx_rating_quantiles_by_genre(spark, d).collect()
    assert {r.Genre for r in got} == set(by_genre)
    for r in got:
        values = sorted(by_genre[r.Genre])
        n = len(values)
        assert r.Listings == n
        assert r.P25 <= r.P50 <= r.P75
        tol = max(1, 0.01 * n)
        for q, v in ((0.25, r.P25), (0.5, r.P50), (0.75, r.P75)):
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - tol <= q * n <= hi + tol


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_top_reviewed_apps(spark, folder):
    d = data_dir(folder)
    counts = dict(duck(d).sql("SELECT App, count(*) FROM app_reviews GROUP BY App").fetchall())
    total = sum(counts.values())
    got = estimates.approx_top_reviewed_apps(spark, d).collect()
    assert [r.Rank for r in got] == list(range(1, min(20, len(counts)) + 1))
    for r in got:
        assert abs(r.Estimated_Rows - counts[r.App]) <= 0.001 * total
    twentieth = sorted(counts.values(), reverse=True)[19]
    must = {a for a, c in counts.items() if c > twentieth + 0.002 * total}
    assert must <= {r.App for r in got}


def test_stratified_sample(spark):
    d = data_dir("sf0.1")
    sizes = dict(
        duck(d)
        .sql(
            "SELECT Sentiment, count(*) FROM app_reviews "
            "WHERE Sentiment IN ('Positive', 'Negative', 'Neutral') GROUP BY 1"
        )
        .fetchall()
    )
    sample = estimates.sample_reviews_by_label(spark, d)
    got = dict((r[0], r[1]) for r in sample.groupBy("Sentiment").count().collect())
    for label, n in sizes.items():
        assert abs(got[label] - 0.05 * n) <= 4 * math.sqrt(0.05 * 0.95 * n) + 1
    again = estimates.sample_reviews_by_label(spark, d)
    assert sorted(map(tuple, sample.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)


def test_top_apps_however_even_the_counts(spark):
    from storelens.operators.approx import approx_top_reviewed_apps

    apps = spark.range(200_000).selectExpr("concat('app', id) AS App")
    hot = spark.range(50).selectExpr("'hot' AS App")
    got = approx_top_reviewed_apps(apps.union(hot)).collect()
    assert len(got) == 20 and [r.Rank for r in got] == list(range(1, 21))
    assert (got[0].App, got[0].Estimated_Rows) == ("hot", 50.0)


def test_sample_does_not_depend_on_the_splits(spark):
    samples = []
    for size in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append(sorted(map(tuple, estimates.sample_reviews_by_label(spark, data_dir("sf0.1")).collect()), key=repr))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1]
