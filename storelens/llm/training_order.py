"""Token sequences on disk in the order in which training reads them.

Texts are encoded, joined with an end mark and cut into sequences of equal
length. A keyed Feistel permutation gives each sequence its slot in the global
order: a few rounds mix the two halves of its number's bits, and a result
beyond the last slot goes through again until it falls inside (cycle-walking).
That is a bijection, so no shuffled list of slots exists anywhere.

Each shard has ``SHARD_SEQUENCES`` slots and is written by one task. Every record has the
same number of bytes: the tokens as little-endian 16-bit integers and a line
feed, which Spark's text writer adds. The record of a slot is found by
arithmetic, so reading can start, or resume after a stop, anywhere.

Shards are written in up to ``PASSES`` passes over the stored sequences. Each pass
shuffles only its own shards' tokens, and its shuffle files go before the next one.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.bpe import SPLIT_PATTERN, default_ranks_path, read_ranks
from storelens.llm.shingles import mix
from storelens.llm.tables import stored
from storelens.session import new_run_folder

LENGTH = 2048
SHARD_SEQUENCES = 4096
ROUNDS = 6
PASSES = 4
REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def permuted(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slots of sequence numbers below ``count``: a permutation of ``0 .. count - 1`` that ``key`` selects."""
    half = np.uint64(max(1, ((count - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(2 * key + 1))
    slots = numbers.astype(np.uint64)
    outside = np.arange(len(slots))
    while len(outside):
        left, right = slots[outside] >> half, slots[outside] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        slots[outside] = left << half | right
        outside = outside[slots[outside] >= count]
    return slots.astype(np.int64)


def _slot(number: Column, count: int, key: int) -> Column:
    @F.arrow_udf("long")
    def slot(numbers: pa.Array) -> pa.Array:
        return pa.array(permuted(numbers.to_numpy(zero_copy_only=False), count, key))

    # Else Spark would compute it twice, for a filter by slot and for the result, with a Python worker for each.
    return slot.asNondeterministic()(number)


def _sequences(batches: Iterator[pa.RecordBatch], ranks, length: int) -> Iterator[pa.RecordBatch]:
    """Sequences from rows ``key, text``, numbered within the task."""
    encoder = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
    end, part, number = len(ranks.value), TaskContext.get().partitionId(), 0
    open_tokens, open_keys = np.zeros(0, "<u2"), []

    def batch_of(rows: list[np.ndarray], keys: list[list], filled: list[int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([part] * len(rows), pa.int32()), pa.array(range(number, number + len(rows)), pa.int64()),
            pa.array(filled, pa.int32()), pa.array(keys, pa.list_(pa.int64())), pa.array([r.tobytes() for r in rows], pa.binary()),
        ], ["part", "row", "n_tokens", "keys", "tokens"])

    for batch in batches:
        rows, keys = [], []
        for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
            new = np.array([*encoder.encode_ordinary(text or ""), end], "<u2")
            open_tokens = np.concatenate([open_tokens, new])
            open_keys.append(key)
            while len(open_tokens) >= length:
                rows.append(open_tokens[:length])
                keys.append(open_keys)
                open_tokens = open_tokens[length:]
                open_keys = [key] if len(open_tokens) else []
        yield batch_of(rows, keys, [length] * len(rows))
        number += len(rows)
    if len(open_tokens):
        padded = np.concatenate([open_tokens, np.full(length - len(open_tokens), end, "<u2")])
        yield batch_of([padded], [open_keys], [len(open_tokens)])


@contextmanager
def _removing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Meanwhile Spark removes the shuffle files of each job as soon as the job is done."""
    before = spark.conf.get(REMOVE_SHUFFLE_FILES, "false")
    spark.conf.set(REMOVE_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLE_FILES, before)


def write_training_order(
    docs: DataFrame,
    folder: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    length: int = LENGTH,
    shard_sequences: int = SHARD_SEQUENCES,
    order_key: int = 1,
    ranks_path: str | None = None,
) -> DataFrame:
    """Writes all texts as token sequences in the order of ``order_key``; returns where each sequence is.

    Shards go to ``folder/shard=<number>`` (a new folder below the cluster's shared
    one by default). Returns per sequence its ``slot``, ``shard``, ``byte_offset``,
    ``n_tokens`` and ``keys`` (the documents in it). Only a task's last sequence is
    filled up, with end marks. A null or empty text is an end mark alone. The
    vocabulary must leave 16-bit integers one value for that mark. Other columns
    are not read.
    """
    spark = docs.sparkSession
    ranks = read_ranks(ranks_path or default_ranks_path())
    if len(ranks) > 2**16 - 1:
        raise ValueError(f"{len(ranks)} tokens and an end mark do not fit 16-bit integers")
    shared = spark.sparkContext.broadcast(ranks)
    sequences = stored(
        docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(
            lambda batches: _sequences(batches, shared, length), "part int, row long, n_tokens int, keys array<long>, tokens binary"
        ),
        "sequences",
    )
    count = sequences.count()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sequences.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    starts = stored(starts, "starts")  # one small row per task; as a file its size is known, and Spark can choose the join by it
    placed = (
        sequences.join(starts, "part")
        .withColumn("slot", _slot(F.col("start") + F.col("row"), count, order_key))
        .withColumn("shard", F.floor(F.col("slot") / shard_sequences))
    )
    folder = folder or new_run_folder(spark, "training-order")
    records = placed.select("shard", "slot", F.col("tokens").cast("string").alias("record"))
    shards = -(-count // shard_sequences)
    passes = max(1, min(PASSES, shards))
    with _removing_shuffle_files(spark):
        for n in range(passes):
            (
                records.filter(F.col("shard").between(shards * n // passes, shards * (n + 1) // passes - 1))
                .repartition("shard")
                .sortWithinPartitions("shard", "slot")
                .select("shard", "record")
                .write.mode("append" if n else "error")
                .partitionBy("shard")
                .text(folder, compression="none", lineSep="\n")
            )
    offset = F.pmod("slot", F.lit(shard_sequences)) * (2 * length + 1)
    return placed.select("slot", "shard", offset.alias("byte_offset"), "n_tokens", "keys")


def read_shard(content: bytes, first: int = 0, length: int = LENGTH) -> np.ndarray:
    """The sequences (n, length) of a shard's bytes, from its ``first`` record on."""
    return np.frombuffer(content, np.dtype([("tokens", "<u2", length), ("end", "u1")]), offset=first * (2 * length + 1))["tokens"]
