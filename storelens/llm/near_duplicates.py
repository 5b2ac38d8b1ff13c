"""Near-duplicate documents: MinHash bands, Bayesian pruning, exact verification.

1. Every text becomes a set of word shingles and a MinHash signature. Documents
   with equal sets form a class; only one text of each class goes on.
2. Signatures are cut into bands. Classes that agree on a band meet in a
   bucket. The members of a bucket pass one after the other by the ones kept
   before: signatures are compared a few hashes at a time, and a comparison
   stops as soon as the posterior probability of enough similarity falls below
   ``MISS``. What survives joins classes to families.
3. Families are verified on the full sets, and the links that hold give the
   components.

Step 2 lets pairs through down to half the required closeness, so that a
family holds every link between its members although a bucket's members are
compared with few of the others. With distance = 1 - similarity, and links at
distance d or less: a member within 2d of a kept one is not kept itself; a
later member linked to it is then within 3d of the kept one, and so joins the
same family. No pairs are listed, in a bucket or in a family; a bucket passes
through memory as a stream, and families of more than ``BLOCK`` classes are
verified in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.shingles import mix, shingle_sets
from storelens.llm.tables import stored
from storelens.operators.graph import connected_components
from storelens.operators.joins import lookup_join

BANDS, ROWS = 32, 5  # two texts of similarity 0.8 miss each other in every band once in 300,000 times
HASHES = BANDS * ROWS
STEP = 32  # hashes compared before the next look at the posterior
MISS = 1e-4
BLOCK = 2000

_FACTORS = (np.random.default_rng(5).integers(0, 2**32, (HASHES, 1), np.uint32) | np.uint32(1)).astype(np.uint32)
_SHIFTS = np.random.default_rng(6).integers(0, 2**32, (HASHES, 1), np.uint32)

SKETCH = "n_shingles long, set_id binary, signature binary, bands array<long>"


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of 64-bit shingles."""
    low = np.full(HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), 2048):
        part = shingles[start : start + 2048].astype(np.uint32)
        np.minimum(low, (part * _FACTORS + _SHIFTS).min(axis=1), out=low)
    return low


def set_digest(shingles: np.ndarray) -> bytes:
    """128 bits that stand for a set."""
    return np.array([mix(shingles ^ np.uint64(k)).sum(dtype=np.uint64) for k in (1, 2)]).tobytes()


def sketches(text: Column, words: int) -> Column:
    """Set size, set digest, signature (a byte a hash) and band keys of a text column."""

    @F.arrow_udf(SKETCH)
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, digests, signatures, bands = [], [], [], []
        place = np.arange(1, BANDS + 1, dtype=np.uint64)
        for shingles in shingle_sets((t.as_py() for t in texts), words):
            sizes.append(len(shingles))
            low = minhash(shingles)
            digests.append(set_digest(shingles))
            signatures.append(low.astype(np.uint8).tobytes())
            key = place.copy()
            for row in low.reshape(BANDS, ROWS).T:
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + row)
            bands.append(key.view(np.int64))
        offsets = np.arange(len(sizes) + 1, dtype=np.int32) * BANDS
        keys = pa.ListArray.from_arrays(offsets, np.concatenate(bands) if bands else np.zeros(0, np.int64))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary()), keys],
            ["n_shingles", "set_id", "signature", "bands"],
        )

    return sketch(text)


def fewest_matches(similarity: float, miss: float = MISS) -> list[int]:
    """For 0, STEP, 2 STEP ... compared hashes: with fewer matches, ``similarity`` is less likely than ``miss``.

    The prior is uniform, so the posterior tail is a binomial sum. Signatures keep
    one byte a hash, hence unequal hashes match once in 256 times.
    """
    p, bounds = similarity + (1 - similarity) / 256, []
    for n in range(0, HASHES + 1, STEP):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += comb(n + 1, m) * p**m * (1 - p) ** (n + 1 - m)
        bounds.append(m)
    return bounds


def surely_matches(similarity: float, miss: float = MISS) -> int:
    """With so many matches in a whole signature, less than ``similarity`` is less likely than ``miss``."""
    p, tail, m = similarity + (1 - similarity) / 256, 0.0, HASHES + 2
    while tail < miss:
        m -= 1
        tail += comb(HASHES + 1, m) * p**m * (1 - p) ** (HASHES + 1 - m)
    return m


def _bucket_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links that join each bucket's families, from rows ``(key, set_id, signature)`` in the order of ``key``.

    ``family`` numbers the families of the kept members. A row is linked to one
    member of each family that it is near to, which makes them one: at most
    two links a row in all.
    """
    distance = 1 - percent / 100
    bounds, sure = fewest_matches(max(0.05, 1 - 3 * distance)), surely_matches(1 - 2 * distance)
    bucket, kept, ids, family = None, np.zeros((16, HASHES), np.uint8), [], np.zeros(16, np.int64)
    for batch in batches:
        src, dst = [], []
        signatures = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)
        for key, own, signature in zip(batch["key"].to_pylist(), batch["set_id"].to_pylist(), signatures):
            if key != bucket:
                bucket, ids, kept, family = key, [], kept[:16], family[:16]
            count = len(ids)
            left, matches = np.arange(count), np.zeros(count, np.int64)
            for n, least in enumerate(bounds[1:]):
                part = slice(n * STEP, (n + 1) * STEP)
                matches = matches + (kept[left, part] == signature[part]).sum(axis=1)
                left, matches = left[matches >= least], matches[matches >= least]
                if not len(left):
                    break
            joined, members = np.unique(family[left], return_index=True)
            src += [own] * len(joined)
            dst += [ids[k] for k in left[members].tolist()]
            if len(joined) > 1:
                family[:count][np.isin(family[:count], joined)] = joined[0]
            if not (matches >= sure).any():
                if count == len(kept):
                    kept, family = np.concatenate([kept, np.zeros_like(kept)]), np.concatenate([family, np.zeros_like(family)])
                kept[count] = signature
                family[count] = joined[0] if len(joined) else count
                ids.append(own)
        yield pa.RecordBatch.from_arrays([pa.array(src, pa.binary()), pa.array(dst, pa.binary())], ["src", "dst"])


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it is linked to, directly or through others.

    A search from one set counts its common shingles with all sets not reached yet.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1].ravel()
    owner = np.repeat(np.arange(count), sizes)
    own = np.split(codes, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(codes), bool)
    label = np.full(count, -1)
    for first in range(count):
        if label[first] >= 0:
            continue
        label[first], queue = first, [first]
        while queue:
            i = queue.pop()
            marked[own[i]] = True
            common = np.bincount(owner[marked[codes]], minlength=count)
            marked[own[i]] = False
            near = np.flatnonzero((label < 0) & (100 * common >= percent * (sizes + sizes[i] - common)))
            if len(near):
                label[near] = first
                queue += near.tolist()
                left = label[owner] < 0
                codes, owner = codes[left], owner[left]
    return label


def _verified(words: int, percent: int):
    def verify(members: pa.Table) -> pa.Table:
        sets = dict.fromkeys(members["set_id"].to_pylist())
        for shingles in shingle_sets(members["_text"].to_pylist(), words):
            if (digest := set_digest(shingles)) in sets:  # a repeated key may bring another text along
                sets[digest] = shingles
        ids = list(sets)
        label = link_sets(list(sets.values()), percent)
        return pa.table({
            "src": pa.array(ids, pa.binary()),
            "dst": pa.array([ids[k] for k in label.tolist()], pa.binary()),
            "split": pa.array([members["split"][0].as_py()] * len(ids), pa.bool_()),
        })

    return verify


def near_duplicate_components(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Groups documents whose shingle sets overlap by ``percent`` % of their union or more.

    Returns per row of ``docs``: ``key``, ``n_shingles`` (distinct shingles of
    ``words`` words), ``component_id`` (the smallest key reachable by links,
    itself included) and ``kept`` (true for that smallest one). Texts that are
    null or hold no word have no shingles and are linked with nothing; equal
    sets are always linked. Rows that repeat a key each return a row. Other
    columns are not read.
    """
    sketched = stored(
        docs.select(F.col(key).alias("_key"), sketches(F.col(text), words).alias("_s")).select("_key", "_s.*"), "sketches"
    )
    filled = sketched.filter("n_shingles > 0")
    classes = stored(
        filled.groupBy("set_id").agg(
            F.min("_key").alias("first_key"), F.first("signature").alias("signature"), F.first("bands").alias("bands")
        ),
        "classes",
    )
    bucket = Window.partitionBy("key")
    met = (
        classes.select("set_id", F.explode("bands").alias("key"))
        .withColumn("_met", F.count(F.lit(1)).over(bucket))
        .filter("_met > 1")
        .select("key", "set_id")
    )
    links = (
        met.join(classes.select("set_id", "signature"), "set_id")
        .repartition("key")
        .sortWithinPartitions("key", "set_id")
        .select("key", "set_id", "signature")
        .mapInArrow(lambda batches: _bucket_links(batches, percent), "src binary, dst binary")
        .distinct()
    )
    links = stored(links, "links")
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    families = connected_components(nodes, links)

    blocks = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), block)
    )
    members = (
        lookup_join(families.withColumnRenamed("node", "set_id"), blocks, "component")
        .join(classes.select("set_id", "first_key"), "set_id")
        .select("set_id", "first_key", "component", (F.col("blocks") > 1).alias("split"), block.alias("a"), F.explode(others).alias("b"))
    )
    texts = (
        docs.select(F.col(key).alias("first_key"), F.col(text).alias("_text"))
        .join(members, "first_key")
        .withColumns({"low": F.least("a", "b"), "high": F.greatest("a", "b")})
    )
    verified = stored(
        texts.groupBy("component", "low", "high").applyInArrow(_verified(words, percent), "src binary, dst binary, split boolean"),
        "verified",
    )
    split = verified.filter("split")
    joined = connected_components(split.select(F.col("src").alias("node")).distinct(), split.select("src", "dst"))
    labels = verified.filter("NOT split").select(F.col("src").alias("set_id"), F.col("dst").alias("component")).union(
        joined.select(F.col("node").alias("set_id"), "component")
    )
    labelled = classes.select("set_id", "first_key").join(labels, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_key").alias("component_id"))
    reached = lookup_join(labelled.select("set_id", "component"), smallest, "component").select("set_id", "component_id")
    found = lookup_join(filled.select("_key", "n_shingles", "set_id"), reached, "set_id").select("_key", "n_shingles", "component_id")
    alone = sketched.filter("n_shingles = 0").select("_key", "n_shingles", F.col("_key").alias("component_id"))
    return found.union(alone).select(
        F.col("_key").alias(key), "n_shingles", "component_id", F.col("_key").eqNullSafe(F.col("component_id")).alias("kept")
    )
