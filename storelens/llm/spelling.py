"""Spelling variants: words that differ by one letter, found with a dictionary of trie-node pairs.

The beginnings of all words are the nodes of a trie, their ends those of a trie of
the reversed words; both are numbered. A word can be cut at each place into a
beginning and an end, which is a pair of two integers, and it can be cut with one
letter skipped. Two words that give the same pair, both with a letter skipped,
differ in that letter. If only one skips a letter, it has that letter more. So an
equal pair is an exact proof, and no strings are compared.

The words that give the same pair differ in one letter at one place, so that there
are never more of them than letters. Of equal letters in a row only the first is
skipped when looking for a shorter word; thus two words meet exactly once.

Nodes are numbered where the sorted words lie: each range of words numbers its own.
Only beginnings of the words between two ranges can occur in both; these get
their numbers first.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.tables import stored

LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS = 7
LEAST_COUNT = 2
RATIO = 10  # a word's usual form is so many times as frequent
RANGE_WORDS = 50_000
SAMPLES = 20  # words looked at for each bound between two ranges


def text_words(text: Column, least_letters: int = LEAST_LETTERS) -> Column:
    """All runs of at least ``least_letters`` Latin letters in a text, with A-Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(f"({LETTERS}{{{least_letters},}})"), F.lit(1))
    return F.transform(runs, lambda run: F.translate(run, UPPER, LOWER))


def word_counts(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """How often each ``word`` occurs (``n``), for words of enough letters that occur often enough."""
    counts = words.filter(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") >= least_count)


def _numbers(batches: Iterator[pa.RecordBatch], known: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """Adds each word's node numbers to rows in the order of ``_range`` and ``_spelt``."""
    place, before, nodes, last = None, "", [0], 0
    for batch in batches:
        flat, offsets = [], [0]
        for number, word in zip(batch["_range"].to_pylist(), batch["_spelt"].to_pylist()):
            if number != place:
                place, before, nodes, last = number, "", [0], (number + 1) << 32
            same = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                same += 1
            del nodes[same + 1 :]
            for end in range(same + 1, len(word) + 1):
                node = known.get(word[:end])
                if node is None:
                    last += 1
                    node = last
                nodes.append(node)
            before = word
            flat += nodes
            offsets.append(len(flat))
        numbered = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int64()))
        yield pa.RecordBatch.from_arrays([*batch.columns[2:], numbered], [*batch.schema.names[2:], "_nodes"])


def number_nodes(words: DataFrame, spelt: Column, name: str) -> DataFrame:
    """``words`` with the numbers of the trie nodes that lie on the way to each word in column ``name``.

    ``spelt`` is the distinct text under which a word stands in the trie. The first
    number is that of the root, 0. ``words`` must be read from files. The number of ranges grows
    with the words, and the driver holds ``SAMPLES`` words a range to find their bounds.
    """
    rows = words.withColumn("_spelt", spelt)
    count = words.count()
    ranges = max(count // RANGE_WORDS, int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    share = min(1.0, SAMPLES * ranges / max(count, 1))
    sample = sorted(r[0] for r in rows.sample(share, seed=7).select("_spelt").collect())
    bounds = sample[:: max(1, len(sample) // ranges)][1:]
    beginnings = dict.fromkeys(start for word in bounds for start in accumulate(word))
    shared = words.sparkSession.sparkContext.broadcast((bounds, {start: n for n, start in enumerate(beginnings, 1)}))

    @F.arrow_udf("int")
    def range_of(texts: pa.Array) -> pa.Array:
        bounds = shared.value[0]
        return pa.array([bisect_right(bounds, t) for t in texts.to_pylist()], pa.int32())

    schema = ", ".join(f"`{c}` {t}" for c, t in words.dtypes)
    return (
        rows.select(range_of("_spelt").alias("_range"), "_spelt", *words.columns)
        .repartitionById(len(bounds) + 1, F.col("_range"))
        .sortWithinPartitions("_range", "_spelt")
        .mapInArrow(lambda batches: _numbers(batches, shared.value[1]), f"{schema}, _nodes array<long>")
        .withColumnRenamed("_nodes", name)
    )


def near_words(counts: DataFrame) -> DataFrame:
    """Per word of ``counts`` that has near words, their number ``n_near`` and the ``best`` one.

    ``counts`` has distinct words and their counts ``n``. Words are near if one inserted, deleted or
    replaced letter makes them equal. ``best`` is a struct of the near word of
    largest ``n`` (``less`` is ``-n``); among equals the first in code-point order.
    """
    numbered = number_nodes(counts, F.col("word"), "starts")
    numbered = number_nodes(stored(numbered, "word-starts"), F.reverse("word"), "ends")
    size, place = F.length("word"), F.col("_place")
    skips = place > size
    at = F.when(skips, place - size - 1).otherwise(place)
    cuts = (
        numbered.withColumn("_place", F.explode(F.sequence(F.lit(0), 2 * size)))
        .withColumns({"skips": skips, "_at": at})
        .select(
            F.get("starts", F.col("_at")).alias("start"),
            F.get("ends", size - F.col("_at") - F.col("skips").cast("int")).alias("end"),
            F.struct(
                (-F.col("n")).alias("less"),
                "word",
                "skips",
                (~F.substring("word", F.col("_at"), F.lit(1)).eqNullSafe(F.substring("word", F.col("_at") + 1, F.lit(1))) | (F.col("_at") == 0)).alias("first"),
            ).alias("cut"),
        )
    )
    pair = Window.partitionBy("start", "end")
    met = cuts.withColumn("_met", F.count(F.lit(1)).over(pair)).filter("_met > 1").groupBy("start", "end").agg(F.collect_list("cut").alias("cuts"))

    def near(a: Column, b: Column) -> Column:
        replaced = a["skips"] & b["skips"] & (a["word"] != b["word"])
        return replaced | (a["skips"] & a["first"] & ~b["skips"]) | (b["skips"] & b["first"] & ~a["skips"])

    others = F.filter("cuts", lambda other: near(F.col("cut"), other))
    return (
        met.select("cuts", F.explode("cuts").alias("cut"))
        .select("cut.word", F.transform(others, lambda x: F.struct(x["less"].alias("less"), x["word"].alias("word"))).alias("near"))
        .filter(F.size("near") > 0)
        .groupBy("word")
        .agg(F.sum(F.size("near")).alias("n_near"), F.min(F.array_min("near")).alias("best"))
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """Per ``word`` that has a ``form``, the ``root``: the last word reached from form to form.

    Every round doubles the steps taken. A form is several times as frequent as its
    word, so there are few steps.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = links.join(further, "root", "left")
        if not moved.filter("further IS NOT NULL").limit(1).count():
            return links
        links = stored(moved.select("word", F.coalesce("further", "root").alias("root")), "word-roots")


def spelling_variants(counts: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Groups misspelt and rare words with their usual forms.

    ``counts`` has distinct, non-null words and their counts ``n``; see :func:`word_counts`.
    Returns per word ``n``, ``n_near`` (words one letter away), ``form`` (the most frequent of
    them, if at least ``ratio`` times as frequent; among equals the first in code-point
    order), ``form_n`` and ``root``, the word that forms lead to in the end (the word itself
    if it has no form). Other columns are not read.
    """
    counts = stored(counts.select("word", F.col("n").cast("long").alias("n")), "word-counts")
    usual = -F.col("best.less") >= ratio * F.col("n")
    found = stored(
        counts.join(near_words(counts), "word", "left").select(
            "word",
            F.when(usual, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("best.less")).alias("form_n"),
        ),
        "near-words",
    )
    roots = follow_forms(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
