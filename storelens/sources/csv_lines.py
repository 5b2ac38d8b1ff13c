"""Exported CSV files held as text lines, one row per line keyed by (file, line_no).

Records are parsed in place with ``from_csv``: Spark's own CSV parser, with
its defaults (comma separator, double-quote quoting, backslash escape), run as
an expression over the ``line`` column. No line is moved to the driver or to
Python, so the parse is a narrow, pipelined projection that scales with the
number of lines. Fields bind by position to a fixed schema: missing trailing
fields are NULL, extra fields are dropped, an empty unquoted field is NULL,
and line 1 of every file (the header) yields no row.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.numbers import READABLE_NUMBER, parse_number


def _ddl(columns) -> str:
    return ", ".join(f"`{c}` STRING" for c in columns)


def file_records(lines: DataFrame, prefix: str) -> DataFrame:
    """Data lines (not headers) of the files whose path starts with ``prefix``."""
    return lines.filter(F.col("file").startswith(prefix) & (F.col("line_no") > 1))


def parse_records(lines: DataFrame, prefix: str, columns) -> DataFrame:
    """``file, line_no`` and one string column per name in ``columns``, bound by position."""
    parsed = file_records(lines, prefix).select(
        "file", "line_no", F.from_csv("line", _ddl(columns)).alias("_r")
    )
    return parsed.select("file", "line_no", *[F.col(f"_r.`{c}`").alias(c) for c in columns])


def void_unreadable_records(records: DataFrame, value_columns, number_columns) -> DataFrame:
    """Type ``number_columns`` as doubles; a record with any unreadable number is voided whole.

    That is how a typed CSV read has always treated a bad number: the whole
    record, not just the field, becomes NULL, while the row itself stays.
    """
    bad = None
    for c in number_columns:
        b = F.col(c).isNotNull() & ~F.col(c).rlike(READABLE_NUMBER)
        bad = b if bad is None else bad | b
    out = []
    for c in value_columns:
        value = parse_number(c) if c in number_columns else F.col(c)
        out.append(F.when(~bad, value).alias(c))
    return records.select("file", "line_no", *out)


def parse_by_header(lines: DataFrame, prefix: str, default) -> tuple[DataFrame, list[str]]:
    """Records of the files under ``prefix``, each bound by its own header line, and all column names.

    Files with equal headers are parsed together; only the distinct header lines
    reach the driver. Without any header the names are ``default``.
    """
    headers = lines.filter(F.col("file").startswith(prefix) & (F.col("line_no") == 1)).select("file", "line")
    layouts = sorted(r["line"] for r in headers.select("line").distinct().collect())
    if len(layouts) < 2:
        names = next(csv.reader(layouts), None) or list(default)
        return parse_records(lines, prefix, names), names
    records = None
    for layout in layouts:
        files = headers.filter(F.col("line") == layout).select("file")
        part = parse_records(lines.join(files, "file", "left_semi"), prefix, next(csv.reader([layout])))
        records = part if records is None else records.unionByName(part, allowMissingColumns=True)
    return records, [c for c in records.columns if c not in ("file", "line_no")]


# Candidate types in the order a value is tried, narrowest first.
_INT = r"^\s*[+-]?[0-9]+\s*\z"
_BOOLEAN = r"(?i)^\s*(true|false)\s*\z"


def infer_types(records: DataFrame, columns) -> dict[str, str]:
    """Narrowest type that every non-NULL value of each column fits: int, bigint, double, boolean or string.

    One aggregation pass over the data computes four flags per column; only
    that single row of flags reaches the driver.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c)
        aggs += [
            F.bool_and(v.rlike(_INT) & v.try_cast("int").isNotNull()).alias(f"i{i}"),
            F.bool_and(v.rlike(_INT) & v.try_cast("bigint").isNotNull()).alias(f"l{i}"),
            F.bool_and(v.rlike(READABLE_NUMBER)).alias(f"d{i}"),
            F.bool_and(v.rlike(_BOOLEAN)).alias(f"b{i}"),
        ]
    flags = records.agg(*aggs).first()
    types = {}
    for i, c in enumerate(columns):
        if flags[f"i{i}"]:
            types[c] = "int"
        elif flags[f"l{i}"]:
            types[c] = "bigint"
        elif flags[f"d{i}"]:
            types[c] = "double"
        elif flags[f"b{i}"]:
            types[c] = "boolean"
        else:
            types[c] = "string"
    return types


def cast_inferred(records: DataFrame, types: dict[str, str]) -> DataFrame:
    cols = []
    for c, t in types.items():
        if t == "string":
            cols.append(F.col(c))
        elif t == "double":
            cols.append(parse_number(c).alias(c))
        else:
            cols.append(F.trim(F.col(c)).try_cast(t).alias(c))
    return records.select("file", "line_no", *cols)
