"""Checking exported CSV files, held as text lines, before they are loaded.

Everything is counted by column expressions in one pass. Lost lines show as gaps in the
line numbers: each file's numbers are marked in bitmaps of 32,768 bits, which tasks
build for their own lines and only then send on, so no line number is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPED_QUOTE = r'\\"'
QUOTED = r'"[^"]*("|\z)'


def field_count(line: Column | str) -> Column:
    """Fields of a CSV line: one more than its commas outside double quotes.

    Quotes open and close in turn, and one that is never closed lasts to the end of the line. A quote
    after a backslash is plain text.
    """
    outside = F.regexp_replace(F.regexp_replace(line, ESCAPED_QUOTE, ""), QUOTED, "")
    return F.length(outside) - F.length(F.replace(outside, F.lit(","), F.lit(""))) + 1


def csv_load_audit(lines: DataFrame, layouts: dict[str, tuple[str, ...]]) -> DataFrame:
    """Per file: whether its header is right, its records, those too short or too long, and lost lines.

    ``layouts`` names the expected columns by the start of the file's path; other files are left out.
    Line 1 is the header. A file without one has no matching header.
    """
    layout = reduce(
        lambda rest, item: F.when(F.col("file").startswith(item[0]), F.struct(F.lit(len(item[1])).alias("fields"), F.lit(",".join(item[1])).alias("header"))).otherwise(rest),
        layouts.items(),
        F.lit(None),
    )
    header, fields = F.col("line_no") == 1, field_count("line")
    judged = lines.withColumn("_layout", layout).filter("_layout IS NOT NULL").select(
        "file",
        F.when(F.col("line_no") > 0, F.col("line_no")).alias("_no"),
        F.when(header, F.col("line") == F.col("_layout.header")).alias("_header"),
        (~header).cast("long").alias("_record"),
        (~header & (fields < F.col("_layout.fields"))).cast("long").alias("_short"),
        (~header & (fields > F.col("_layout.fields"))).cast("long").alias("_long"),
    )
    counts = [F.sum(c).alias(c) for c in ("_record", "_short", "_long")]
    by_bitmap = judged.groupBy("file", F.bitmap_bucket_number("_no").alias("_bitmap")).agg(
        F.bool_and("_header").alias("_header"),
        *counts,
        F.max("_no").alias("_last"),
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("_no"))).alias("_present"),
    )
    return by_bitmap.groupBy("file").agg(
        F.bool_and("_header").alias("_header"), *counts, F.max("_last").alias("_last"), F.sum("_present").alias("_present")
    ).select(
        "file",
        F.coalesce("_header", F.lit(False)).alias("Header_Matches"),
        F.col("_record").alias("Records"),
        F.col("_short").alias("Short_Records"),
        F.col("_long").alias("Long_Records"),
        F.coalesce(F.col("_last") - F.col("_present"), F.lit(0)).alias("Missing_Lines"),
    )
