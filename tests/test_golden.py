"""Hand-built catalogue and review rows with every quirk of the cleaning rules.

All rows are made up for the test. Expected values are worked out by hand
from the cleaning rules, not copied from any run.
"""

import csv
import io
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from storelens.operators import catalog as cat
from storelens.operators import enrich
from storelens.operators import reviews as rev
from storelens.schemas import CATALOG_COLUMNS, CATALOG_SCHEMA, REVIEW_COLUMNS, REVIEW_TEXT_SCHEMA
from storelens.sources.files import (
    read_csv_typed,
    read_delimited,
    write_delimited,
    write_parquet_gzip,
)

APPS_CSV = """App,Category,Rating,Reviews,Size,Installs,Type,Price,ContentRating,Genres,LastUpdated,CurrentVer,AndroidVer
Alpha,ART,4.1,159,19M,"10,000+",Free,0,Everyone,Art;Play,"January 7, 2018",1.0,4.0 and up
Alpha,FAMILY,4.5,200,8.5M,"10,000+",Free,0,Everyone,Art,"March 15, 2018",1.1,4.0 and up
Beta,GAME,4.0,3.0M,201k,100+,Paid,$4.99,Teen,Action,"May 20, 2017",2.0,4.1 and up
Gamma,TOOLS,NaN,0,Varies with device,0+,Paid,$1.65,Everyone,Tools,"February 30, 2018",1.0,5.0 and up
Delta,GAME;KIDS,3.9,12,2G,500+,Free,0,Teen,Action;Play,"December 1, 2016",3.2,4.4 and up
Epsilon,TOOLS,4.8,7,1M,50+,Free,0,,Tools,"June 2, 2018",1.0,4.0 and up
Zeta,TOOLS,19,3.7,512K,50+,Paid,4.99$,Everyone,Tools,1.0.19,1.0,4.0 and up
Eta,TOOLS,4.2
"""

REVIEWS_CSV = """App,Translated_Review,Sentiment,Sentiment_Polarity,Sentiment_Subjectivity
Alpha,good,Positive,0.5,0.6
Alpha,bad,Negative,-0.25,0.4
Alpha,nan,nan,nan,nan
Beta,nan,nan,nan,nan
Gamma,fine,Neutral,0.0,0.0
Gamma,great,Positive,1.0,nan
Delta,,,,
Orphan,ok,Positive,0.2,0.1
"""


def _rows(text, n):
    out = []
    for rec in list(csv.reader(io.StringIO(text)))[1:]:
        rec = [v if v != "" else None for v in rec][:n]
        out.append(rec + [None] * (n - len(rec)))
    return out


@pytest.fixture(scope="module")
def apps(spark):
    return spark.createDataFrame(_rows(APPS_CSV, 13), CATALOG_SCHEMA)


@pytest.fixture(scope="module")
def reviews(spark):
    return spark.createDataFrame(_rows(REVIEWS_CSV, 5), REVIEW_TEXT_SCHEMA)


def _by_app(df, col):
    return {r["App"]: r[col] for r in df.collect()}


def test_two_per_app_means_differ(reviews):
    everything = _by_app(rev.app_sentiment(reviews), "Average_Sentiment_Polarity")
    assert everything == {"Alpha": 0.125, "Beta": None, "Gamma": 0.5, "Delta": None, "Orphan": 0.2}
    surviving = _by_app(rev.reviewed_app_sentiment(reviews), "Average_Sentiment_Polarity")
    assert surviving == {"Alpha": 0.125, "Gamma": 0.0, "Delta": None, "Orphan": 0.2}


def test_best_apps_order_and_filter(apps):
    got = [(r.App, r.Rating) for r in cat.best_apps(apps).collect()]
    assert got[0] == ("Zeta", 19.0)
    assert sorted(got[1:]) == [("Alpha", 4.1), ("Alpha", 4.5), ("Beta", 4.0)]
    assert [r for _, r in got] == sorted((r for _, r in got), reverse=True)


def test_clean_apps_rows(apps):
    rows = {(r.App, r.Reviews): r for r in cat.clean_apps(apps).collect()}
    assert len(rows) == 6
    a = rows[("Alpha", 159)]
    assert (a.Category, a.Rating, a.Size, a.Price, a.Genres) == (["ART"], 4.1, 19.0, None, ["Art", "Play"])
    assert a.Last_Updated.isoformat() == "2018-01-07T00:00:00"
    b = rows[("Beta", None)]
    assert (b.Size, b.Price) == (0.0, 4.49)
    g = rows[("Gamma", 0)]
    assert math.isnan(g.Rating) and g.Price == 1.48 and g.Last_Updated is None
    d = rows[("Delta", 12)]
    assert (d.Category, d.Size, d.Genres) == (["GAME", "KIDS"], 2.0, ["Action", "Play"])
    z = rows[("Zeta", 3)]
    assert (z.Rating, z.Size, z.Price, z.Last_Updated) == (19.0, 512.0, None, None)


def test_enrichment_keeps_every_listing(apps, reviews):
    got = {(r.App, r.Reviews): r.Average_Sentiment_Polarity
           for r in enrich.apps_with_sentiment(apps, reviews).collect()}
    assert got == {("Alpha", 159): 0.125, ("Alpha", 200): 0.125, ("Beta", None): None,
                   ("Gamma", 0): 0.0, ("Delta", 12): None, ("Zeta", 3): None}
    cols = enrich.apps_with_sentiment(apps, reviews).columns
    assert cols[0] == "App" and cols[-1] == "Average_Sentiment_Polarity" and len(cols) == 14


def test_genre_metrics(apps, reviews):
    got = {r.Genre: r for r in enrich.genre_metrics(apps, reviews).collect()}
    assert set(got) == {"Action", "Art", "Play", "Tools"}
    assert (got["Action"].Count, got["Action"].Average_Rating, got["Action"].Average_Sentiment_Polarity) == (1, 3.9, None)
    assert got["Art"].Count == 2 and got["Art"].Average_Rating == pytest.approx(4.3)
    assert got["Art"].Average_Sentiment_Polarity == pytest.approx(0.125)
    assert got["Play"].Count == 2 and got["Play"].Average_Rating == pytest.approx(4.0)
    assert math.isnan(got["Tools"].Average_Rating) and got["Tools"].Average_Sentiment_Polarity == 0.0


def test_number_rule_edge_cases(spark):
    from storelens.functions.numbers import integer_part, parse_number

    texts = ["1.5", " 2 ", "1e-1", "NaN", "nan", "inf", "Infinity", "-Infinity", "+Infinity",
             "n/a", "0,25", "", None, ".5", "5.", "--1"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    want = [1.5, 2.0, 0.1, "nan", None, None, math.inf, -math.inf, math.inf, None, None, None, None, 0.5, 5.0, None]
    for g, w in zip(got, want):
        if w == "nan":
            assert math.isnan(g)
        else:
            assert g == w
    ints = ["159", "3.7", "-3", "3.0M", "1,234", "+12", "3."]
    df = spark.createDataFrame([(t,) for t in ints], "t string")
    assert [r[0] for r in df.select(integer_part("t")).collect()] == [159, 3, -3, None, None, 12, 3]


def test_escaped_quote_reading(spark):
    folder = tempfile.mkdtemp(prefix="storelens-golden-")
    path = os.path.join(folder, "reviews.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("App,Translated_Review,Sentiment,Sentiment_Polarity,Sentiment_Subjectivity\n")
        f.write('D,"say ""hi"", ok",Positive,0.25,0.5\n')
    default = read_csv_typed(spark, path, REVIEW_TEXT_SCHEMA).first()
    assert default.Sentiment_Polarity != "0.25"
    fixed = read_csv_typed(spark, path, REVIEW_TEXT_SCHEMA, escape='"').first()
    assert fixed.Translated_Review == 'say "hi", ok' and fixed.Sentiment_Polarity == "0.25"


def test_section_sign_export_round_trip(spark, apps):
    folder = tempfile.mkdtemp(prefix="storelens-golden-")
    out = os.path.join(folder, "best_apps")
    ranked = cat.best_apps(apps.withColumn("App", F.concat("App", F.lit(" "))))
    write_delimited(ranked, out, single_file=True)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    raw = open(os.path.join(out, parts[0]), "rb").read()
    assert "App§Category§Rating".encode("utf-8") in raw.splitlines()[0]
    back = read_delimited(spark, out, ranked.schema)
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in ranked.collect()]
    with pytest.raises(Exception):
        write_delimited(ranked.limit(1), out, single_file=True)
    write_delimited(ranked.limit(1), out, single_file=True, replace=True)
    assert read_delimited(spark, out, ranked.schema).count() == 1


def test_gzip_parquet_sink(spark, apps):
    folder = tempfile.mkdtemp(prefix="storelens-golden-")
    out = os.path.join(folder, "clean")
    write_parquet_gzip(cat.clean_apps(apps), out, single_file=True)
    parts = [p for p in os.listdir(out) if p.endswith(".parquet")]
    assert len(parts) == 1 and ".gz." in parts[0]
    import pyarrow.parquet as pq

    meta = pq.ParquetFile(os.path.join(out, parts[0])).metadata
    assert meta.row_group(0).column(0).compression == "GZIP"
    assert spark.read.parquet(out).count() == 6


def test_columns_keep_raw_names(apps, reviews):
    assert cat.complete_listings(apps).columns == list(CATALOG_COLUMNS)
    assert rev.non_void_reviews(reviews).columns == list(REVIEW_COLUMNS)


@pytest.fixture(scope="module")
def csv_files():
    folder = tempfile.mkdtemp(prefix="storelens-golden-")
    paths = {}
    for name, text in (("apps", APPS_CSV), ("reviews", REVIEWS_CSV)):
        paths[name] = os.path.join(folder, f"{name}.csv")
        with open(paths[name], "w", encoding="utf-8") as f:
            f.write(text)
    return folder, paths


def test_file_jobs_end_to_end(spark, csv_files):
    from storelens.plans import csv_jobs

    folder, paths = csv_files
    sentiment = {r.App: r.Average_Sentiment_Polarity
                 for r in csv_jobs.app_sentiment_from_csv(spark, paths["reviews"]).collect()}
    assert sentiment == {"Alpha": 0.125, "Beta": None, "Gamma": 0.5, "Delta": None, "Orphan": 0.2}

    best = os.path.join(folder, "best_apps")
    csv_jobs.best_apps_to_text(spark, paths["apps"], best, single_file=True)
    part = [p for p in os.listdir(best) if p.startswith("part-")]
    lines = open(os.path.join(best, part[0]), encoding="utf-8").read().splitlines()
    assert lines[0].split("§")[:3] == ["App", "Category", "Rating"]
    assert [ln.split("§")[0] for ln in lines[1:]][0] == "Zeta" and len(lines) == 5

    assert csv_jobs.clean_apps_from_csv(spark, paths["apps"]).count() == 6

    enriched = os.path.join(folder, "enriched")
    csv_jobs.apps_with_sentiment_to_parquet(spark, paths["apps"], paths["reviews"], enriched, single_file=True)
    assert spark.read.parquet(enriched).count() == 6

    metrics = os.path.join(folder, "metrics")
    csv_jobs.genre_metrics_to_parquet(spark, paths["apps"], paths["reviews"], metrics)
    got = {r.Genre: r.Count for r in spark.read.parquet(metrics).collect()}
    assert got == {"Action": 1, "Art": 2, "Play": 2, "Tools": 1}


def test_delimited_round_trip_is_exact(spark):
    # Made-up values covering every text shape the export must carry unchanged.
    values = ("", " a ", 'q"x', "x§y", None, "back\\slash", "new\nline")
    schema = "a string, b string, c string, d string, e string, f string, g string"
    df = spark.createDataFrame([values], schema)
    out = os.path.join(tempfile.mkdtemp(prefix="storelens-golden-"), "text")
    write_delimited(df, out, single_file=True)
    assert tuple(read_delimited(spark, out, df.schema).first()) == values


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_row_count_invariants(spark, folder):
    from storelens.plans import core
    from tests.conftest import data_dir

    d = data_dir(folder)
    catalog = spark.read.parquet(f"{d}/app_catalog.parquet")
    reviews_df = spark.read.parquet(f"{d}/app_reviews.parquet")
    assert enrich.apps_with_sentiment(catalog, reviews_df).count() == cat.clean_apps(catalog).count()
    counts = enrich.genre_metrics(catalog, reviews_df).agg(F.sum("Count")).first()[0]
    assert counts == enrich.genre_app_sentiment_matches(catalog, reviews_df).count()
    assert core.reviewed_app_sentiment(spark, d).count() <= core.app_sentiment(spark, d).count()


def test_failed_write_raises(spark, apps):
    folder = tempfile.mkdtemp(prefix="storelens-golden-")
    blocker = os.path.join(folder, "not-a-folder")
    with open(blocker, "w") as f:
        f.write("x")
    with pytest.raises(Exception):
        write_parquet_gzip(cat.clean_apps(apps), os.path.join(blocker, "out"))
