"""Apps whose reviews are worded alike: top-k cosine search over sparse word weights.

Comparing all pairs of apps would grow with the square of their number. Instead an
index holds for each word the ``LISTED`` apps in which it weighs most, and all words of the
``HUBS`` apps with the most different words. The first are apps with few words, the best matches of
other apps with few words; an app with many words is most like those that use nearly all of them. So a word
of an app adds at most ``LISTED + HUBS`` entries, however many apps there are.

Apps meet the index in parts, each in one task that adds up the entries and keeps only the best: the pairs
themselves are never shuffled. A hub's sum is its similarity. The best ``CANDIDATES`` others are then
compared in full.

The similarities returned are exact; the choice of apps is approximate. It misses
an app that shares only words that are light in it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.joins import split_by_weight
from storelens.operators.ranking import top_k_per_group
from storelens.operators.review_stats import NON_LETTERS, PLACEHOLDER
from storelens.session import new_run_folder

LISTED = 100
HUBS = 100
CANDIDATES = 10
PART_ENTRIES = 1_000_000  # words of the apps that one task looks up
BLOCK_ENTRIES = 8_000_000  # index entries that one task holds; a larger index is cut by app
WORDS_AT_ONCE = 5000


def app_words(reviews: DataFrame) -> DataFrame:
    """``App, entries``: the lower-cased words of an app's written reviews, as hashes, each with its number of occurrences ``n``."""
    text = F.col("Translated_Review")
    written = reviews.filter(text.isNotNull() & (text != PLACEHOLDER)).select("App", text)

    def counted(rows: DataFrame) -> DataFrame:
        words = rows.select("App", F.explode(F.split(text, NON_LETTERS)).alias("word")).filter("word <> ''")
        counts = words.groupBy("App", F.xxhash64(F.lower("word")).alias("word")).agg(F.count(F.lit(1)).alias("n"))
        return counts.groupBy("App").agg(F.collect_list(F.struct("word", "n")).alias("entries"))

    ordinary, hot = split_by_weight(written, "App")
    return counted(ordinary).unionByName(counted(hot))


def word_weights(counts: DataFrame, users: DataFrame) -> DataFrame:
    """``app, entries``: weights of length 1 per app, from occurrences times ln(apps / apps using the word), by ascending word.

    ``users`` has the number of apps ``_users`` of each word. Words that all apps use weigh nothing
    and are left out, and so are apps without any other word.
    """
    apps = counts.agg(F.count(F.lit(1))).scalar()
    weighed = counts.select("app", F.inline("entries")).join(users, "word").select("app", "word", (F.col("n") * F.log(apps / F.col("_users"))).alias("w"))
    length = F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("_length")
    found = weighed.filter("w > 0").groupBy("app").agg(F.sort_array(F.collect_list(F.struct("word", "w"))).alias("entries"), length)
    return found.select("app", F.transform("entries", lambda e: F.struct(e["word"].alias("word"), (e["w"] / F.col("_length")).alias("w"))).alias("entries"))


def _flat(lists: pa.ChunkedArray) -> tuple[pa.StructArray, np.ndarray]:
    """All elements of a list column, and where each row's end, after a leading 0."""
    rows = lists.combine_chunks()
    return rows.flatten(), np.concatenate([[0], np.cumsum(rows.value_lengths().to_numpy())]).astype(np.int64)


def best_of_index(apps: pa.Table, index: pa.Table, k: int) -> pa.Table:
    """For each app its ``k`` most similar hubs and ``CANDIDATES`` best other apps of the index, with their sums."""
    found: list[tuple[np.ndarray, ...]] = []
    if apps.num_rows and index.num_rows:
        index = index.sort_by("word")
        listed, starts = _flat(index["listed"])
        keys = index["word"].to_numpy()
        others, place = np.unique(listed.field("other").to_numpy(), return_inverse=True)
        weights, hub = listed.field("w").to_numpy(), np.zeros(len(others), bool)
        hub[place[listed.field("hub").to_numpy(zero_copy_only=False)]] = True
        entries, ends = _flat(apps["entries"])
        words, own = entries.field("word").to_numpy(), entries.field("w").to_numpy()
        for app, first, last in zip(apps["app"].to_numpy(), ends[:-1], ends[1:]):
            sums = np.zeros(len(others))
            for a in range(first, last, WORDS_AT_ONCE):
                b = min(a + WORDS_AT_ONCE, last)
                at = np.minimum(np.searchsorted(keys, words[a:b]), len(keys) - 1)
                known = keys[at] == words[a:b]
                at = at[known]
                sizes = starts[at + 1] - starts[at]
                near = np.arange(sizes.sum()) + np.repeat(starts[at] - np.cumsum(sizes) + sizes, sizes)
                sums += np.bincount(place[near], np.repeat(own[a:b][known], sizes) * weights[near], len(others))
            sums[others == app] = 0
            met = np.flatnonzero(sums)
            for some, most in ((met[hub[met]], k), (met[~hub[met]], CANDIDATES)):
                best = some[np.lexsort((others[some], -sums[some]))[:most]] if len(some) > most else some
                found.append((np.full(len(best), app), others[best], sums[best], hub[best]))
    columns = map(np.concatenate, zip(*found)) if found else ([], [], [], [])
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.bool_()))], ["app", "other", "sum", "hub"])


def dot_product(words: Column, weights: Column, other_words: Column, other_weights: Column) -> Column:
    """Inner product of two sparse vectors given as ascending word hashes and their weights."""

    @F.arrow_udf("double")
    def product(a: pa.Array, x: pa.Array, b: pa.Array, y: pa.Array) -> pa.Array:
        found = np.zeros(len(a))
        columns = [(c.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(c.value_lengths().to_numpy())])) for c in (a, x, b, y)]
        for row in range(len(a)):
            keys, own, others, theirs = (flat[ends[row] : ends[row + 1]] for flat, ends in columns)
            at = np.minimum(np.searchsorted(others, keys), len(others) - 1)
            common = others[at] == keys
            found[row] = own[common] @ theirs[at[common]]
        return pa.array(found)

    return product(words, weights, other_words, other_weights)


def similar_apps(reviews: DataFrame, k: int = 5) -> DataFrame:
    """For every app the ``k`` apps whose reviews are worded most alike, with the cosine of their word weights.

    Apps that share no word with a weight have no row; neither do pairs of similarity 0.
    Apps and words take part as numbers. An app's words are held in one row, at 16 bytes each; these
    rows are written below the cluster's shared folder, as several steps read them.
    """
    spark = reviews.sparkSession
    folder = new_run_folder(spark, "app-vectors")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counts = kept(app_words(reviews).select(F.monotonically_increasing_id().alias("app"), F.col("App").alias("name"), "entries"), "counts")
    users = kept(counts.select(F.explode("entries.word").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("_users")), "users")
    vectors = kept(word_weights(counts.select("app", "entries"), users), "weights")

    hubs = vectors.select("app", F.size("entries").alias("_size")).orderBy(F.desc("_size"), "app").limit(HUBS).select("app", F.lit(True).alias("hub"))
    entries = vectors.join(F.broadcast(hubs), "app", "left").select(F.col("app").alias("other"), F.coalesce("hub", F.lit(False)).alias("hub"), F.inline("entries"))
    index = kept(top_k_per_group(entries, ["word"], [F.desc("hub"), F.desc("w"), F.asc("other")], LISTED + HUBS), "index")

    def pieces(size: int, most: int) -> int:
        return max(1, -(-size // most))

    blocks = pieces(index.count(), BLOCK_ENTRIES)
    parts = pieces(vectors.agg(F.sum(F.size("entries"))).first()[0] or 0, PART_ENTRIES)
    part, block = F.pmod(F.xxhash64("app"), F.lit(parts)).alias("part"), F.pmod(F.xxhash64("other"), F.lit(blocks)).alias("block")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    listed = index.groupBy("word", block).agg(F.collect_list(F.struct("other", "w", "hub")).alias("listed"))
    met = (
        vectors.select("app", "entries", part, every(blocks).alias("block"))
        .groupBy("part", "block")
        .cogroup(listed.select("*", every(parts).alias("part")).groupBy("part", "block"))
        .applyInArrow(lambda apps, index: best_of_index(apps, index, k), "app long, other long, sum double, hub boolean")
    )
    met = kept(met, "met")

    own = vectors.select("app", F.col("entries.word").alias("a"), F.col("entries.w").alias("x"))
    compared = (
        met.filter("NOT hub")
        .select("app", "other")
        .join(own.toDF("other", "b", "y"), "other")
        .join(own, "app")
        .select("app", "other", dot_product(*map(F.col, "axby")).alias("Similarity"))
    )
    compared = compared.unionByName(met.filter("hub").select("app", "other", F.col("sum").alias("Similarity")))
    apps = counts.select("app", "name")
    nearest = top_k_per_group(compared, ["app"], [F.desc("Similarity"), F.asc("other")], k)
    return nearest.join(apps.toDF("other", "Similar_App"), "other").join(apps, "app").select(
        F.col("name").alias("App"), "Rank", "Similar_App", "Similarity"
    )
