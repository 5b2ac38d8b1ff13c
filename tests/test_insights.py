"""Jobs that look for something to act on, against their reference SQL and plain Python."""

import itertools
import math
import os
import random
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from storelens.operators import names
from storelens.operators.ranking import rank_all
from storelens.operators.review_words import typical_reviews
from storelens.operators.similarity import similar_apps
from storelens.plans import insights as jobs
from storelens.plans import insights_sql as sql
from storelens.operators.turning_points import cheapest_periods
from storelens.sources.csv_audit import field_count
from tests.compare import assert_same, duck, rows_of
from tests.conftest import data_dir

CASES = {
    "weekly_review_chart": sql.WEEKLY_REVIEW_CHART_SQL,
    "csv_load_audit": sql.CSV_LOAD_AUDIT_SQL,
    "orphan_review_repairs": sql.ORPHAN_REVIEW_REPAIRS_SQL,
    "update_sentiment_shift": sql.UPDATE_SENTIMENT_SHIFT_SQL,
    "genre_complaint_words": sql.GENRE_COMPLAINT_WORDS_SQL,
    "release_reception": sql.RELEASE_RECEPTION_SQL,
    "feed_archive_reconciliation": sql.FEED_ARCHIVE_RECONCILIATION_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    d = data_dir(folder)
    assert_same(getattr(jobs, name)(spark, d), duck(d), CASES[name])


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _corrections(typed, listed):
    """Per name its nearest listed names within two edits, by comparing all pairs."""
    found = {}
    for name, rows in Counter(typed).items():
        if name not in listed:
            near = sorted((_edits(name, other), other) for other in listed if abs(len(name) - len(other)) <= 2)
            best = [other for d, other in near if d == near[0][0] <= 2]
            found[name] = (rows, near[0][0] if best else None, len(best), best[0] if len(best) == 1 else None)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_name_corrections_equal_brute_force(spark, folder):
    d = data_dir(folder)
    typed = [r.App for r in spark.read.parquet(f"{d}/app_releases.parquet").collect()]
    listed = {r.App for r in spark.read.parquet(f"{d}/app_catalog.parquet").collect()}
    rows = jobs.release_name_corrections(spark, d).collect()
    assert {r.App: tuple(r)[1:] for r in rows} == _corrections(typed, listed)


def test_corrections_of_short_and_close_names(spark):
    listed = ["", "a", "abc", "abcd", "xyzzy", "Mail", "Mall", "🎵 Tune", "long name with many words"]
    typed = ["b", "abcde", "ab", "Mael", "🎵🎵 Tune", "yxzzy", "long nme wth many words", "lng nme wth many words", "abc", "q" * 9]
    frames = [spark.createDataFrame([(x,) for x in part], "App string") for part in (typed, listed)]
    rows = names.release_name_corrections(*frames).collect()
    assert {r.App: tuple(r)[1:] for r in rows} == _corrections(typed, set(listed))


@pytest.mark.parametrize("job, table", [("orphan_review_repairs", "app_reviews"), ("release_name_corrections", "app_releases")])
def test_repaired_table_changes_only_names(spark, job, table):
    output = os.path.join(tempfile.mkdtemp(prefix="storelens-repair-"), "out")
    report = getattr(jobs, job)(spark, data_dir("odd"), output=output).collect()
    corrected = {r.App: r.Catalog_App for r in report if r.Catalog_App}
    assert corrected
    before = spark.read.parquet(f"{data_dir('odd')}/{table}.parquet")
    after = spark.read.parquet(f"{output}/repaired")
    assert after.columns == before.columns
    want = [(corrected.get(r.App, r.App), *r[before.columns.index("App") + 1 :]) for r in before.collect()]
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)[before.columns.index("App") :]) for r in after.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_similar_apps_come_near_the_exact_list(spark, folder):
    reviews = spark.read.parquet(f"{data_dir(folder)}/app_reviews.parquet")
    counts = defaultdict(Counter)
    for r in reviews.collect():
        if r.Translated_Review not in (None, "nan"):
            counts[r.App].update(w.lower() for w in regex.findall(r"\p{L}+", r.Translated_Review))
    counts = {app: c for app, c in counts.items() if c}
    users = Counter(word for c in counts.values() for word in c)
    weights = {app: {w: n * math.log(len(counts) / users[w]) for w, n in c.items()} for app, c in counts.items()}
    lengths = {app: math.sqrt(sum(w * w for w in v.values())) for app, v in weights.items()}

    def cosine(a, b):
        common = sum(w * weights[b].get(word, 0) for word, w in weights[a].items())
        return common / lengths[a] / lengths[b] if common else 0.0

    exact = {a: [s for s in sorted((cosine(a, b) for b in counts if b != a), reverse=True)[:5] if s > 0] for a in counts}
    got = defaultdict(list)
    for r in sorted(similar_apps(reviews).collect(), key=lambda r: (r.App, r.Rank)):
        assert r.Similar_App != r.App and r.Similarity == pytest.approx(cosine(r.App, r.Similar_App))
        got[r.App].append(r.Similarity)
        assert r.Rank == len(got[r.App])
    some = [a for a in exact if exact[a]]
    good = [a for a in some if len(got[a]) == len(exact[a]) and all(x >= y - 0.05 for x, y in zip(got[a], exact[a]))]
    assert len(good) >= 0.95 * len(some) > 0


def test_complete_ranking_over_many_ranges(spark):
    rows = spark.range(5000).select((F.col("id") % 3 % 2).alias("g"), F.pmod(F.hash("id"), F.lit(40)).alias("x"), "id")
    got = rank_all(rows, "g", [F.desc("x"), F.asc("id")])
    want = rows.selectExpr("g", "x", "id", "row_number() OVER (PARTITION BY g ORDER BY x DESC, id) AS Rank")
    assert rows_of(got) == rows_of(want)
    assert rank_all(rows.limit(0), "g", [F.asc("id")]).count() == 0


def test_fields_are_counted_outside_quotes(spark):
    lines = {"": 1, "a,b": 2, 'a,"b,c",d': 3, '"a ""x, y"" b",c': 2, 'a,"b,c': 2, '\\"a,b\\",c': 3, '"a\\",b",c': 2, ",,": 3}
    rows = spark.createDataFrame(list(lines.items()), "line string, n int").select("line", "n", field_count("line").alias("got"))
    assert [r for r in rows.collect() if r.n != r.got] == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_typical_reviews_are_the_best_of_their_group(spark, folder):
    reviews = spark.read.parquet(f"{data_dir(folder)}/app_reviews.parquet")
    groups = defaultdict(list)
    for r in reviews.collect():
        if r.Translated_Review not in (None, "nan") and r.Sentiment in ("Positive", "Negative"):
            groups[r.App, r.Sentiment].append(r.Translated_Review)
    got = {(r.App, r.Sentiment): r for r in jobs.typical_reviews(spark, data_dir(folder)).collect()}
    for key, texts in groups.items():
        words = {t: {w.lower() for w in regex.findall(r"\p{L}+", t)} for t in texts}
        counts = Counter(w for t in texts for w in words[t])
        length = math.sqrt(sum(n * n for n in counts.values()))
        scores = {t: sum(counts[w] for w in ws) / math.sqrt(len(ws)) / length for t, ws in words.items() if ws}
        if scores:
            r = got.pop(key)
            assert r.Reviews == len(texts)
            assert r.Typicality == pytest.approx(max(scores.values())) == scores[r.Translated_Review]
    assert not got


def test_every_event_is_written_once_with_its_release(spark):
    output = os.path.join(tempfile.mkdtemp(prefix="storelens-releases-"), "out")
    jobs.release_reception(spark, data_dir("odd"), output=output)
    feed = spark.read.parquet(f"{data_dir('odd')}/review_feed.parquet")
    written = spark.read.parquet(output)
    assert written.columns == [*feed.columns, "release_id"]
    assert rows_of(written.drop("release_id")) == rows_of(feed.distinct())


def test_repairs_make_the_archive_agree(spark):
    output = os.path.join(tempfile.mkdtemp(prefix="storelens-archive-"), "out")
    report = jobs.feed_archive_reconciliation(spark, data_dir("odd"), output=output)
    archive = spark.read.parquet(f"{data_dir('odd')}/review_archive.parquet")
    feed = spark.read.parquet(f"{data_dir('odd')}/review_feed.parquet")
    mended = archive.join(report, "feed_id", "left_anti").unionByName(spark.read.parquet(f"{output}/repairs"))
    assert rows_of(mended) == rows_of(feed.distinct().select(*archive.columns))


def _division_cost(days, starts, price):
    cost = price * (len(starts) - 1)
    for a, b in zip(starts, [*starts[1:], len(days)]):
        part = [x for day in days[a:b] for x in day]
        cost += sum((x - sum(part) / len(part)) ** 2 for x in part)
    return cost


def test_periods_are_the_cheapest_of_all_divisions():
    rng = random.Random(8)
    for _ in range(60):
        level = rng.choice([1, 3, 5])
        days = []
        for _ in range(rng.randint(1, 9)):
            level = rng.choice([1, 3, 5]) if rng.random() < 0.3 else level
            days.append([min(5, max(1, level + rng.randint(-1, 1))) for _ in range(rng.randint(1, 9))])
        sums = [np.array([sum(x**k for x in day) for day in days]) for k in range(3)]
        got = _division_cost(days, cheapest_periods(*sums, 15.0), 15.0)
        every = ([0, *cut] for n in range(len(days)) for cut in itertools.combinations(range(1, len(days)), n))
        assert got == pytest.approx(min(_division_cost(days, starts, 15.0) for starts in every))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_periods_hold_every_rating_once(spark, folder):
    d = data_dir(folder)
    rows = jobs.rating_turning_points(spark, d)
    totals = rows.groupBy("App").agg(F.sum("Ratings").alias("n"), F.sum(F.col("Ratings") * F.col("Average_Stars")).alias("stars"), F.min("Period_Start").alias("first"), F.max("Period_End").alias("last"))
    want = "SELECT App, count(*), sum(Stars)::DOUBLE, min(rated_at)::DATE, max(rated_at)::DATE FROM star_ratings WHERE Stars BETWEEN 1 AND 5 GROUP BY App"
    assert_same(totals, duck(d), want)
    assert rows.groupBy("App").count().filter("count > 1").count() > 0


def test_words_of_ordinary_apps_are_counted_where_they_lie(spark):
    """One shuffle of the texts serves every later step; only much reviewed apps have their words shuffled."""
    reviews = spark.read.parquet(f"{data_dir('sf0.001')}/app_reviews.parquet")
    plan = typical_reviews(reviews)._jdf.queryExecution().executedPlan().toString()
    ordinary, others = plan.split("LeftAnti", 1)
    assert ordinary.count("Exchange hashpartitioning") == 1 < others.count("Exchange hashpartitioning")


def test_apps_with_many_words_find_each_other(spark):
    """Made-up reviews: each word weighs more in 310 apps that have no other than in the two apps with all words."""
    words = ["alpha", "beta", "gamma", "delta", "kappa", "omega"]
    rows = [(f"{word} {i}", word) for word in words for i in range(310)] + [("one", " ".join(words)), ("two", " ".join(words))]
    found = similar_apps(spark.createDataFrame(rows, "App string, Translated_Review string")).filter("Rank = 1 AND App IN ('one', 'two')")
    got = {r.App: (r.Similar_App, r.Similarity) for r in found.collect()}
    assert got == {"one": ("two", pytest.approx(1.0)), "two": ("one", pytest.approx(1.0))}
