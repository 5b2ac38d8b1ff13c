"""Catalogue and review reports against their reference SQL, plus brute-force checks."""

import pytest

from storelens.plans import catalog_reports as jobs
from storelens.plans import catalog_reports_sql as sql
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = {
    "type_metrics": sql.TYPE_METRICS_SQL,
    "content_rating_metrics": sql.CONTENT_RATING_METRICS_SQL,
    "install_tier_metrics": sql.INSTALL_TIER_METRICS_SQL,
    "paid_genre_prices": sql.PAID_GENRE_PRICES_SQL,
    "monthly_update_activity": sql.MONTHLY_UPDATE_ACTIVITY_SQL,
    "stale_listings": sql.STALE_LISTINGS_SQL,
    "genre_rating_histogram": sql.GENRE_RATING_HISTOGRAM_SQL,
    "min_android_version_counts": sql.MIN_ANDROID_VERSION_COUNTS_SQL,
    "genre_pair_counts": sql.GENRE_PAIR_COUNTS_SQL,
    "category_genre_crosstab": sql.CATEGORY_GENRE_CROSSTAB_SQL,
    "top_apps_per_genre": sql.TOP_APPS_PER_GENRE_SQL,
    "catalog_duplicate_apps": sql.CATALOG_DUPLICATE_APPS_SQL,
    "app_review_counts": sql.APP_REVIEW_COUNTS_SQL,
    "review_label_counts": sql.REVIEW_LABEL_COUNTS_SQL,
    "duplicate_reviews": sql.DUPLICATE_REVIEWS_SQL,
    "orphan_reviews": sql.ORPHAN_REVIEWS_SQL,
    "unreviewed_apps": sql.UNREVIEWED_APPS_SQL,
    "app_review_length_stats": sql.APP_REVIEW_LENGTH_STATS_SQL,
    "review_word_frequencies": sql.REVIEW_WORD_FREQUENCIES_SQL,
    "review_quarantine": sql.REVIEW_QUARANTINE_SQL,
    "catalog_quarantine": sql.CATALOG_QUARANTINE_SQL,
    "catalog_validation_report": sql.CATALOG_VALIDATION_REPORT_SQL,
    "genre_monthly_sentiment": sql.GENRE_MONTHLY_SENTIMENT_SQL,
    "genre_review_labels": sql.GENRE_REVIEW_LABELS_SQL,
    "catalog_change_log": sql.CATALOG_CHANGE_LOG_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    d = data_dir(folder)
    assert_same(getattr(jobs, name)(spark, d), duck(d), CASES[name])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_per_app_keys(spark, folder):
    """Only App, Last_Updated, Reviews and Category are fixed when rows tie further."""
    d = data_dir(folder)
    got = jobs.catalog_latest_per_app(spark, d).select("App", "Last_Updated", "Reviews", "Category")
    want = (
        "SELECT App, Last_Updated, Reviews, Category FROM ("
        + sql.CATALOG_LATEST_PER_APP_SQL
        + ")"
    )
    assert_same(got, duck(d), want)


def _components_by_union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        smallest = min(members)
        for m in members:
            out[m] = (smallest, len(members))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_genre_components_brute_force(spark, folder):
    d = data_dir(folder)
    con = duck(d)
    from storelens.plans.core_sql import CLEAN

    sets = con.sql(
        f"SELECT list_distinct(list_filter(Genres, lambda g: g <> '')) FROM ({CLEAN})"
    ).fetchall()
    nodes, pairs = set(), []
    for (g,) in sets:
        nodes.update(g)
        g = sorted(g)
        pairs += [(a, b) for i, a in enumerate(g) for b in g[i + 1 :]]
    want = _components_by_union_find(pairs, nodes)
    got = {r.Genre: (r.Component, r.Size) for r in jobs.genre_components(spark, d).collect()}
    assert got == want


def test_change_log_on_a_long_made_up_history(spark):
    import random

    import duckdb
    import pyarrow as pa

    from storelens.operators.history import catalog_change_log
    from storelens.schemas import CATALOG_COLUMNS, CATALOG_SCHEMA
    from tests.compare import rows_of, sql_rows

    rng = random.Random(5)
    months = ["January", "February", "March", "May", "August"]
    rows = []
    # Made-up listings: two apps with many re-listings over five months, copies included.
    for app in ("Hot App", "Other App"):
        for i in range(60):
            rows.append({
                "App": app, "Category": rng.choice(["TOOLS", "GAME;KIDS"]),
                "Rating": rng.choice(["4.1", "NaN", "3.9", "bad"]), "Reviews": rng.choice(["10", "12", "3.0M"]),
                "Size": rng.choice(["1M", "2M"]), "Installs": "100+", "Type": "Free",
                "Price": rng.choice(["0", "$1.99"]), "ContentRating": "Everyone", "Genres": "Tools",
                "LastUpdated": f"{rng.choice(months)} {rng.randint(1, 3)}, 2018",
                "CurrentVer": rng.choice(["1.0", "1.1"]), "AndroidVer": "4.0 and up",
            })
    rows += rows[:15]
    got = catalog_change_log(spark.createDataFrame([tuple(r[c] for c in CATALOG_COLUMNS) for r in rows], CATALOG_SCHEMA))
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    con.register("app_catalog", pa.Table.from_pylist(rows))
    want = sql_rows(con, sql.CATALOG_CHANGE_LOG_SQL)
    assert len(want) > 20
    assert rows_of(got) == want


def test_quarantine_is_one_folder_with_reasons(spark, tmp_path):
    for job, reason, good in (("review_quarantine", "Status", "valid"), ("catalog_quarantine", "Reason", "ok")):
        out = str(tmp_path / job)
        for _ in range(2):
            everything = getattr(jobs, job)(spark, data_dir("odd"), output=out, replace=True).count()
        accepted = spark.read.parquet(f"{out}/rows=accepted")
        bad = spark.read.parquet(f"{out}/rows=quarantined")
        assert {r[0] for r in accepted.select(reason).distinct().collect()} == {good}
        assert good not in {r[0] for r in bad.select(reason).distinct().collect()}
        assert accepted.count() + bad.count() == everything


def test_best_apps_come_back_in_order(spark, tmp_path):
    from storelens.plans import core

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ratings = [r.Rating for r in core.best_apps(spark, data_dir("sf0.01"), output=str(tmp_path / "best")).collect()]
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(ratings) > 100 and ratings == sorted(ratings, reverse=True)
