"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. All documents of a source have the
same expected number of copies, target / size of the source. Their running sum
plus one random offset crosses whole numbers here and there; a document is
taken once for each one that it crosses. The documents of a source stand in
order of size, so long and short ones are taken in proportion.

The running sum needs each document's rank within its source. To keep a source
that holds a third of all documents from landing in one task, documents are
ranked within strata of (size class, slot), and the strata's counts are summed
up separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
SLOTS = 64
OFFSETS = 16


def word_count(text: Column) -> Column:
    """Words (runs of anything but ASCII blanks) of a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to a table of ``source, source_size`` (one row a source).

    Sources in code point order, null last, get the weights in turn and share
    the total size by them. No target exceeds ``most_copies`` times its source;
    what is cut off is shared again by weight. That ends at one common level:
    ``target = min(cap, level * weight)``. With the sources ordered by
    cap / weight, the level is the first that leaves the next source uncapped.
    The windows hold one small row a source.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(number - 1, F.lit(len(weights))) + 1)
    weighted = sizes.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * F.lit(float(most_copies)))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    open_weight = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    levels = weighted.withColumn("_level", left / open_weight)
    fits = F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.col("_level"))
    first_fit = F.min_by(fits, F.when(fits.isNotNull(), F.col("_cap") / F.col("_weight"))).over(everything)
    return levels.withColumn("_common", first_fit).select(
        *sizes.columns, F.least("_cap", F.col("_common") * F.col("_weight")).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    most_copies: int = MOST_COPIES,
    seed: int = 1,
) -> DataFrame:
    """How often the mix takes each document.

    Returns per row of ``docs``: ``key``, ``size`` (words), ``source_size``,
    ``target`` (words the mix wants of the source), ``copies`` and ``taken``
    (``copies * size``). Null sources form one source. Of ``OFFSETS`` random
    offsets, drawn from ``seed`` and the source's name, each source uses the one
    that brings it nearest to its target; a rerun takes the same documents.
    Texts that are null or without words have size 0 and are taken at the rate
    of their source; a source without any words is not taken. Other columns are
    not read.
    """
    sized = stored(
        docs.select(F.col(key).alias("_key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")), "sizes"
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_copies)

    strata = sized.withColumns({
        "_class": F.floor(8 * F.log2(F.col("size") + 1)).cast("int"),
        "_slot": F.pmod(F.xxhash64("_key"), F.lit(SLOTS)).cast("int"),
    })
    stratum = ["_class", "_slot"]
    earlier = Window.partitionBy("source").orderBy(*stratum).rowsBetween(Window.unboundedPreceding, -1)
    counts = strata.groupBy("source", *stratum).agg(F.count(F.lit(1)).alias("_count")).select(
        F.col("source").alias("_source"), *stratum, F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before")
    )
    within = F.row_number().over(Window.partitionBy("source", *stratum).orderBy("size", "_key"))
    ranked = strata.withColumn("_within", within).alias("r").join(
        counts.alias("c"),
        F.col("source").eqNullSafe(F.col("_source")) & (F.col("r._class") == F.col("c._class")) & (F.col("r._slot") == F.col("c._slot")),
    )
    ranked = stored(ranked.select("_key", "source", "size", (F.col("_before") + F.col("_within")).alias("_rank")), "ranks")

    rates = targets.select(
        F.col("source").alias("_source"),
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("_rate"),
        *[(F.pmod(F.xxhash64(F.lit(seed), F.lit(n), "source"), F.lit(2**32)) / 2**32).alias(f"_u{n}") for n in range(OFFSETS)],
    )
    rated = ranked.join(stored(rates, "rates"), F.col("source").eqNullSafe(F.col("_source")))

    def copies(offset: Column) -> Column:
        """Whole numbers that the running sum crosses at this document."""
        return F.floor(F.col("_rank") * F.col("_rate") + offset) - F.floor((F.col("_rank") - 1) * F.col("_rate") + offset)

    misses = rated.groupBy("source", "target").agg(
        *[F.sum(copies(F.col(f"_u{n}")) * F.col("size")).alias(f"_taken{n}") for n in range(OFFSETS)],
        *[F.first(f"_u{n}").alias(f"_u{n}") for n in range(OFFSETS)],
    )
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_taken{n}") - F.col("target")), F.col(f"_u{n}").alias("u")) for n in range(OFFSETS)]))
    offsets = misses.select(F.col("source").alias("_chosen_for"), nearest["u"].alias("_offset"))
    return rated.join(offsets, F.col("source").eqNullSafe(F.col("_chosen_for"))).select(
        F.col("_key").alias(key), "size", "source_size", "target", copies(F.col("_offset")).alias("copies")
    ).withColumn("taken", F.col("copies") * F.col("size"))
