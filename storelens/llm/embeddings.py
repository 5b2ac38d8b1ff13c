"""Near-duplicate vectors: binary codes by iterative quantisation, found in multi-index tables.

1. A rotation is learnt that turns the principal components of unit vectors into
   bits with little loss (iterative quantisation), on a bounded sample.
2. Every vector gets a code. It is cut into ``TABLES`` pieces, and each table
   holds the vectors by one piece. The bits in which near vectors differ are
   mostly those whose value lies close to zero, so a lookup tries a piece with its
   ``WEAK_BITS`` weakest bits set in every way. A pair counts where it is found first.
3. Lookups are tried on pairs made from the sample, just as far apart as links may
   be. Further rotations follow until hardly any of these pairs are missed. Every
   other one keeps the common mean in the vectors: when most of them lie close
   together, nothing but noise is left without it.
4. Candidates are compared by the cosine of their original vectors.

Equal vectors are one class all the way, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.tables import stored
from storelens.operators.graph import connected_components

CODE_BITS = 64
TABLES = 4
PIECE_BITS = CODE_BITS // TABLES
WEAK_BITS = 4
MOST_MISSED = 0.001  # share of pairs at the least cosine; closer pairs are missed less often
MOST_ROTATIONS = 64
SAMPLE_VECTORS = 10_000
LEAST_PAIRS = 4_000  # pairs that lookups are tried on; few vectors take part in several
ITERATIONS = 50


class Rotation(NamedTuple):
    mean: np.ndarray
    projection: np.ndarray
    most_apart: int  # bits in which codes of linked vectors may differ


def learn_rotation(vectors: np.ndarray, seed: int = 3, centre: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """What to subtract from unit vectors (n, d), and the projection (d, CODE_BITS) whose signs are their codes.

    With ``centre`` their mean is subtracted, else nothing. Vectors of fewer dimensions than
    ``CODE_BITS`` get their other bits by random rotations.
    """
    mean = vectors.mean(axis=0) * centre
    centred = vectors - mean
    components = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :CODE_BITS]
    bits = components.shape[1]
    rotation, *further = np.linalg.qr(np.random.default_rng(seed).normal(size=(-(-CODE_BITS // bits), bits, bits)))[0]
    reduced = centred @ components
    for _ in range(ITERATIONS):
        left, _, right = np.linalg.svd(np.where(reduced @ rotation >= 0, 1.0, -1.0).T @ reduced)
        rotation = (left @ right).T
    return mean, components @ np.hstack([rotation, *further])[:, :CODE_BITS]


def _pack(bits: np.ndarray) -> np.ndarray:
    powers = np.left_shift(np.uint64(1), np.arange(bits.shape[1], dtype=np.uint64))
    return (bits * powers).sum(axis=1, dtype=np.uint64).view(np.int64)


def _codes(vectors: np.ndarray, mean: np.ndarray, projection: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of unit vectors, and the places (n, TABLES, WEAK_BITS) of each piece's weakest bits."""
    values = (vectors - mean) @ projection
    strength = np.abs(values).reshape(-1, TABLES, PIECE_BITS)
    return _pack(values >= 0), np.argpartition(strength, WEAK_BITS, axis=2)[:, :, :WEAK_BITS]


def _weak_mask(weak: np.ndarray) -> np.ndarray:
    bits = np.zeros((len(weak), TABLES, PIECE_BITS), bool)
    np.put_along_axis(bits, weak, True, axis=2)
    return _pack(bits.reshape(-1, CODE_BITS))


def _pieces(codes: np.ndarray) -> np.ndarray:
    return codes[:, None] >> np.arange(0, CODE_BITS, PIECE_BITS) & (1 << PIECE_BITS) - 1


def pairs_at(vectors: np.ndarray, cosine: float, seed: int = 4) -> np.ndarray:
    """For each unit vector one at this cosine: every other one lies towards another vector, the rest anywhere."""
    rng = np.random.default_rng(seed)
    towards = rng.normal(size=vectors.shape)
    towards[::2] = 1e-6 * towards[::2] + vectors[rng.permutation(len(vectors))[: len(towards[::2])]]
    towards -= (towards * vectors).sum(axis=1, keepdims=True) * vectors
    towards /= np.maximum(np.linalg.norm(towards, axis=1, keepdims=True), 1e-300)
    return cosine * vectors + np.sqrt(max(0.0, 1 - cosine**2)) * towards


def learn_rotations(vectors: np.ndarray, cosine: float) -> list[Rotation]:
    """Rotations whose tables together find nearly all pairs of unit vectors at this cosine; an error if they can't."""
    vectors = vectors[np.arange(max(len(vectors), LEAST_PAIRS)) % len(vectors)]
    others = pairs_at(vectors, cosine)
    missed, rotations = np.ones(len(vectors), bool), []
    while missed.mean() > MOST_MISSED:
        if len(rotations) == MOST_ROTATIONS:
            raise RuntimeError(f"{MOST_ROTATIONS} rotations miss {missed.mean():.1%} of the pairs at cosine {cosine}")
        mean, projection = learn_rotation(vectors, seed=3 + len(rotations), centre=len(rotations) % 2 == 0)
        (one, one_weak), (other, other_weak) = (_codes(x, mean, projection) for x in (vectors, others))
        apart = one ^ other
        found = np.any([(_pieces(apart & ~_weak_mask(weak)) == 0).any(axis=1) for weak in (one_weak, other_weak)], axis=0)
        missed &= ~found
        rotations.append(Rotation(mean, projection, int(np.bitwise_count(apart.view(np.uint64))[found].max(initial=0))))
    return rotations


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(lists: pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    rows = np.asarray(lists.flatten(), np.float64).reshape(len(lists), -1) if len(lists) else np.zeros((0, 1))
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of very large or small components finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _by_length(lists: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Each length among the lists, with the places of its lists."""
    lengths = np.asarray(lists.value_lengths())
    for size in np.unique(lengths).tolist():
        yield size, np.flatnonzero(lengths == size)


def _places(rotations, vector: Column, tried: int) -> Column:
    """Where tables hold a vector (``tried`` is 0), or where a lookup tries to find its like (``WEAK_BITS``)."""
    ways = np.arange(1 << tried)[:, None] >> np.arange(tried) & 1

    def of_one_length(size: int, unit: np.ndarray) -> pa.Array:
        found = [np.zeros((len(unit), 0, 4), np.int64)]
        for n, (mean, projection, most_apart) in enumerate(rotations.value.get(size, ())):
            codes, weak = _codes(unit, mean, projection)
            flips = (ways << weak[:, :, None, :tried]).sum(axis=3)
            table = (size * MOST_ROTATIONS + n) * TABLES + np.arange(TABLES)[:, None] << PIECE_BITS
            place = (table | _pieces(codes)[:, :, None] ^ flips).reshape(len(unit), TABLES << tried)
            same = (np.broadcast_to(x[:, None], place.shape) for x in (codes, _weak_mask(weak), np.full(len(unit), most_apart)))
            found.append(np.stack([place, *same], axis=2))
        found = np.concatenate(found, axis=1)
        fields = [pa.array(np.ascontiguousarray(found[:, :, k]).ravel()) for k in range(4)]
        offsets = np.arange(len(unit) + 1, dtype=np.int32) * found.shape[1]
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["place", "code", "weak", "most_apart"]))

    @F.arrow_udf("array<struct<place: long, code: long, weak: long, most_apart: long>>")
    def places(vectors: pa.Array) -> pa.Array:
        groups = list(_by_length(vectors))
        if len(groups) < 2:
            return of_one_length(groups[0][0] if groups else 0, _matrix(vectors))
        found = pa.concat_arrays([of_one_length(size, _matrix(vectors.take(pa.array(rows)))) for size, rows in groups])
        return found.take(pa.array(np.argsort(np.concatenate([rows for _, rows in groups]))))

    return places(vector)


def _cosine(one: Column, other: Column) -> Column:
    @F.arrow_udf("double")
    def cosine(ones: pa.Array, others: pa.Array) -> pa.Array:
        found = np.zeros(len(ones))
        for _, rows in _by_length(ones):
            found[rows] = np.einsum("ij,ij->i", *(_matrix(x.take(pa.array(rows))) for x in (ones, others)))
        return pa.array(found)

    return cosine(one, other)


def _piece(code: Column, table: int) -> Column:
    return F.shiftrightunsigned(code, table * PIECE_BITS).bitwiseAND(F.lit((1 << PIECE_BITS) - 1))


def near_vector_components(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Links vectors whose cosine is ``cosine`` or more.

    Returns per row of ``vectors``: ``key``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest key reachable by links, itself included) and
    ``kept`` (true for that smallest one). Vectors link with others of their length.
    Those that are null, zero, or with null or non-finite components link with nothing.
    Rows with null or repeated keys count one by one; null is no component's smallest
    key unless all its keys are null. Other columns are not read.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).alias("_key"), F.col(vector).alias("_vector"))
    fits = usable(F.col("_vector"))
    nothing = rows.filter(~fits).select("_key", F.lit(0).cast("long").alias("n_links"), F.col("_key").alias("component_id"))

    same = rows.filter(fits).groupBy("_vector").agg(F.min("_key").alias("key"), F.count(F.lit(1)).alias("members"))
    node = F.struct(F.col("key").isNull().alias("none"), "key", F.monotonically_increasing_id().alias("number"))
    classes = stored(same.select("_vector", "members", node.alias("node")), "vector-classes")  # fixes the numbers
    learnt = {}
    for size, count in classes.groupBy(F.size("_vector")).count().filter("count > 1").collect():
        sized = classes.filter(F.size("_vector") == size).select("_vector")
        share = min(1.0, SAMPLE_VECTORS / count)
        sample = sized.filter(F.pmod(F.xxhash64("_vector"), F.lit(10**6)) < share * 10**6).toArrow()
        learnt[size] = learn_rotations(_matrix(sample["_vector"].combine_chunks()), cosine)
    rotations = spark.sparkContext.broadcast(learnt)

    held = classes.select(F.col("node.number").alias("b"), F.inline(_places(rotations, F.col("_vector"), 0)))
    held = held.select("b", "place", F.col("code").alias("b_code"), F.col("weak").alias("b_weak"))
    asked = classes.select(F.col("node.number").alias("a"), F.inline(_places(rotations, F.col("_vector"), WEAK_BITS)))
    apart = F.col("code").bitwiseXOR(F.col("b_code"))
    a_finds, b_finds = (apart.bitwiseAND(F.bitwise_not(F.col(weak))) for weak in ("weak", "b_weak"))
    table = F.shiftright("place", PIECE_BITS) % TABLES
    first_found, b_finds_here = F.lit(TABLES), F.lit(False)
    for t in reversed(range(TABLES)):
        first_found = F.when((_piece(a_finds, t) == 0) | (_piece(b_finds, t) == 0), F.lit(t)).otherwise(first_found)
        b_finds_here = F.when(table == t, _piece(b_finds, t) == 0).otherwise(b_finds_here)
    pairs = asked.join(held, "place").filter(
        (F.col("a") != F.col("b"))
        & (F.bit_count(apart) <= F.col("most_apart"))
        & (first_found == table)
        & ((F.col("a") < F.col("b")) | ~b_finds_here)
    )
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    if any(len(found) > 1 for found in learnt.values()):
        pairs = pairs.distinct()
    one, other = (
        classes.select(F.col("node.number").alias(x), *(F.col(c).alias(f"{x}_{c.strip('_')}") for c in ("_vector", "members", "node")))
        for x in "ab"
    )
    links = pairs.join(one, "a").join(other, "b").filter(_cosine(F.col("a_vector"), F.col("b_vector")) >= cosine)
    links = stored(links.select("a_node", "b_node", "a_members", "b_members"), "vector-links")

    ends = links.select(F.col("a_node").alias("node"), F.col("b_members").alias("n")).union(links.select("b_node", "a_members"))
    counts = ends.groupBy("node").agg(F.sum("n").alias("others"))
    nodes = links.select(F.explode(F.array("a_node", "b_node")).alias("node")).distinct()
    components = connected_components(nodes, links.select(F.col("a_node").alias("src"), F.col("b_node").alias("dst")))
    found = (
        classes.join(counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "_vector",
            (F.col("members") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node")["key"].alias("component_id"),
        )
    )
    linked = rows.filter(fits).join(found, "_vector").select("_key", "n_links", "component_id")
    return _named(linked.union(nothing), key)


def _named(found: DataFrame, key: str) -> DataFrame:
    return found.select(
        F.col("_key").alias(key), "n_links", "component_id", F.col("_key").eqNullSafe(F.col("component_id")).alias("kept")
    )
