"""Tracing app names that miss the catalogue back to the listed app that was meant.

Reviews miss it by case or outer blanks, hand-typed release notes by a few letters. Both jobs
return a report with one row per unknown name, from which :func:`repaired` corrects the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.joins import hot_lookup_join, scan_position

MOST_EDITS = 2


def unknown_names(rows: DataFrame, catalog: DataFrame, count: str) -> DataFrame:
    """The distinct App texts of ``rows`` that equal none of the catalogue, with their number of rows."""
    names = rows.groupBy("App").agg(F.count(F.lit(1)).alias(count))
    return names.join(catalog.select("App").distinct(), "App", "left_anti")


def plain_name(name: Column | str) -> Column:
    """A name without outer blanks, in lower case."""
    return F.lower(F.trim(name))


def orphan_review_repairs(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per reviewed name that misses the catalogue: the listed names equal to it but for case and outer blanks.

    ``Catalog_App`` is the one with the most listings, ties going to the first text in code-point order.
    """
    listed = catalog.groupBy("App").agg(F.count(F.lit(1)).alias("_listings"))
    known = listed.groupBy(plain_name("App").alias("_plain")).agg(
        F.count(F.lit(1)).alias("_candidates"), F.min(F.struct((-F.col("_listings")).alias("less"), "App")).alias("_best")
    )
    orphans = unknown_names(reviews, catalog, "Review_Rows").withColumn("_plain", plain_name("App"))
    return orphans.join(known, "_plain", "left").select(
        "App", "Review_Rows", F.coalesce("_candidates", F.lit(0)).alias("Candidates"), F.col("_best.App").alias("Catalog_App")
    )


def _piece_start(length: Column, piece: Column, pieces: int) -> Column:
    """Where the given one of ``pieces`` nearly equal pieces of a text starts, from 0."""
    return F.floor(length * piece / pieces).cast("int")


def name_pieces(names: DataFrame, edits: int) -> DataFrame:
    """Every name cut into ``edits + 1`` pieces: ``_length`` of the name, ``_piece`` number, ``_text``, ``Catalog_App``."""
    size, pieces = F.length("App"), edits + 1
    start = _piece_start(size, F.col("_piece"), pieces)
    return names.select("App", F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("_piece")).select(
        size.alias("_length"),
        "_piece",
        F.substring("App", start + 1, _piece_start(size, F.col("_piece") + 1, pieces) - start).alias("_text"),
        F.col("App").alias("Catalog_App"),
    )


def piece_lookups(names: DataFrame, edits: int) -> DataFrame:
    """All texts under which :func:`name_pieces` may hold a name at most ``edits`` away: ``_length, _piece, _text, App``."""
    size, pieces = F.length("App"), edits + 1
    lengths = F.sequence(F.greatest(size - edits, F.lit(0)), size + edits)
    start = _piece_start(F.col("_length"), F.col("_piece"), pieces)
    width = _piece_start(F.col("_length"), F.col("_piece") + 1, pieces) - start
    return (
        names.select("App", F.explode(lengths).alias("_length"))
        .withColumn("_piece", F.explode(F.sequence(F.lit(0), F.lit(edits))))
        .withColumn("_shift", F.explode(F.sequence(F.lit(-edits), F.lit(edits))))
        .filter((start + F.col("_shift") >= 0) & (start + F.col("_shift") + width <= size))
        .select("_length", "_piece", F.substring("App", start + F.col("_shift") + 1, width).alias("_text"), "App")
        .distinct()
    )


def release_name_corrections(releases: DataFrame, catalog: DataFrame, edits: int = MOST_EDITS) -> DataFrame:
    """Per name of the release log that misses the catalogue: the nearest listed names, at most ``edits`` letters away.

    A listed name is cut into one piece more than there may be edits. A name within reach
    then holds one of the pieces unchanged, moved by no more places than there are
    edits. So equal pieces find every such name, and only these are compared in
    full. ``Catalog_App`` is set only if exactly one name is nearest.
    """
    unknown = unknown_names(releases, catalog, "Release_Rows")
    distance = F.levenshtein("App", "Catalog_App", edits)
    near = (
        piece_lookups(unknown.select("App"), edits)
        .join(name_pieces(catalog.select("App").distinct(), edits), ["_length", "_piece", "_text"])
        .select("App", "Catalog_App", distance.alias("Distance"))
        .filter("Distance >= 0")
        .distinct()
    )
    nearest = (
        near.groupBy("App", "Distance")
        .agg(F.count(F.lit(1)).alias("_candidates"), F.min("Catalog_App").alias("_first"))
        .groupBy("App")
        .agg(F.min(F.struct("Distance", "_candidates", "_first")).alias("_best"))
    )
    return unknown.join(nearest, "App", "left").select(
        "App",
        "Release_Rows",
        "_best.Distance",
        F.coalesce("_best._candidates", F.lit(0)).alias("Candidates"),
        F.when(F.col("_best._candidates") == 1, F.col("_best._first")).alias("Catalog_App"),
    )


def repaired(rows: DataFrame, report: DataFrame) -> DataFrame:
    """``rows`` with App replaced by the report's ``Catalog_App`` where it has one; nothing else changes.

    ``rows`` must come straight from a file scan.
    """
    corrections = report.filter("Catalog_App IS NOT NULL").select("App", "Catalog_App")
    joined = hot_lookup_join(rows, corrections, "App", "left", salt_by=scan_position())
    return joined.withColumn("App", F.coalesce("Catalog_App", "App")).select(*rows.columns)
