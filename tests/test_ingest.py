"""CSV ingest from text lines against Python's csv module, and the file readers against the line parser."""

import csv
import math
import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest

from storelens.plans import ingest
from storelens.schemas import CATALOG_COLUMNS, CATALOG_SCHEMA, REVIEW_COLUMNS
from storelens.sources.files import read_csv_inferred, read_csv_typed
from tests.conftest import data_dir

# The number rule as a Python pattern (Java's \s is ASCII blanks only).
NUMBER = re.compile(
    r"[ \t\n\x0b\f\r]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|[+-]?Infinity|NaN)[ \t\n\x0b\f\r]*"
)


def _lines(folder):
    return pq.read_table(os.path.join(data_dir(folder), "raw_csv_lines.parquet")).to_pylist()


def _python_parse(line, n):
    fields = next(csv.reader([line], escapechar="\\", doublequote=False))
    fields = [f if f != "" else None for f in fields][:n]
    return fields + [None] * (n - len(fields))


def _expected(folder, prefix, n):
    out = {}
    for r in _lines(folder):
        if r["file"].startswith(prefix) and r["line_no"] > 1:
            simple = '""' not in r["line"]
            out[(r["file"], r["line_no"])] = _python_parse(r["line"], n) if simple else None
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_lines_bind_by_position(spark, folder):
    want = _expected(folder, "apps/", len(CATALOG_COLUMNS))
    got = {(r[0], r[1]): list(r[2:]) for r in ingest.ingest_catalog_csv(spark, data_dir(folder)).collect()}
    assert set(got) == set(want)
    for key, fields in want.items():
        if fields is not None:
            assert got[key] == fields, key


def _number(s):
    if s is None:
        return None
    return float(s.strip())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_lines_void_bad_numbers(spark, folder):
    want = _expected(folder, "reviews/", len(REVIEW_COLUMNS))
    got = {(r[0], r[1]): list(r[2:]) for r in ingest.ingest_reviews_csv(spark, data_dir(folder)).collect()}
    assert set(got) == set(want)
    checked = 0
    for key, fields in want.items():
        if fields is None:
            continue
        nums = fields[3:]
        if any(v is not None and not NUMBER.fullmatch(v) for v in nums):
            assert got[key] == [None] * 5, key
        else:
            exp = fields[:3] + [_number(v) for v in nums]
            for g, e in zip(got[key], exp):
                if isinstance(e, float) and math.isnan(e):
                    assert math.isnan(g)
                else:
                    assert g == e, key
        checked += 1
    assert checked > 0


def test_inferred_review_types(spark):
    df = ingest.ingest_reviews_inferred(spark, data_dir("sf0.01"))
    assert df.columns == ["file", "line_no", *REVIEW_COLUMNS]
    # The placeholder text 'nan' is not a number, so both numeric columns stay text.
    assert dict(df.dtypes)["Sentiment_Polarity"] == "string"


def test_file_readers_agree_with_line_parser(spark):
    """Files written from the lines read back, with the positional schema, as the line parser reads them."""
    folder = tempfile.mkdtemp(prefix="storelens-csv-")
    by_file = {}
    for r in _lines("sf0.01"):
        if r["file"].startswith("apps/"):
            by_file.setdefault(r["file"], []).append((r["line_no"], r["line"]))
    for name, rows in by_file.items():
        with open(os.path.join(folder, os.path.basename(name)), "w", encoding="utf-8") as f:
            for _, line in sorted(rows):
                f.write(line + "\n")
    from_files = read_csv_typed(spark, folder, CATALOG_SCHEMA)
    from_lines = ingest.ingest_catalog_csv(spark, data_dir("sf0.01")).drop("file", "line_no")
    assert sorted(map(tuple, from_files.collect()), key=repr) == sorted(
        map(tuple, from_lines.collect()), key=repr
    )
    inferred = read_csv_inferred(spark, folder)
    assert inferred.columns == list(CATALOG_COLUMNS)


def test_inference_picks_the_narrowest_type(spark):
    from storelens.sources import csv_lines

    # Made-up export: one header line, then records of every column kind.
    lines = [
        ("data/a.csv", 1, "small,big,real,flag,text,empty"),
        ("data/a.csv", 2, "1,3000000000,1.5,true,x,"),
        ("data/a.csv", 3, "-2,4,NaN,FALSE,nan,"),
        ("data/a.csv", 4, "3,5,1e-3,true,4,"),
        ("other/b.csv", 2, "zzz,zzz,zzz,zzz,zzz,zzz"),
    ]
    df = spark.createDataFrame(lines, "file string, line_no int, line string")
    records, names = csv_lines.parse_by_header(df, "data/", [])
    assert names == ["small", "big", "real", "flag", "text", "empty"]
    types = csv_lines.infer_types(records, names)
    assert types == {"small": "int", "big": "bigint", "real": "double", "flag": "boolean",
                     "text": "string", "empty": "string"}
    typed = csv_lines.cast_inferred(records, types)
    row = typed.filter("line_no = 2").first()
    assert (row.small, row.big, row.real, row.flag, row.text, row.empty) == (1, 3000000000, 1.5, True, "x", None)


def test_each_file_is_bound_by_its_own_header(spark):
    from storelens.sources import csv_lines

    # Made-up exports that name the same columns in two orders.
    lines = [("r/a.csv", 1, "App,Sentiment"), ("r/a.csv", 2, "maps,Positive"), ("r/b.csv", 1, "Sentiment,App"), ("r/b.csv", 2, "Neutral,chess")]
    records, names = csv_lines.parse_by_header(spark.createDataFrame(lines, "file string, line_no int, line string"), "r/", [])
    assert names == ["App", "Sentiment"]
    assert sorted(map(tuple, records.select(*names).collect())) == [("chess", "Neutral"), ("maps", "Positive")]
