"""Quality rules for documents, judged host by host.

Rules look at one text at a time and fail good texts now and then. Whether a
host is worth keeping shows in how often its texts fail. That share says little
where a host has few documents, so it is shrunk: a beta distribution is fitted to
the shares of all hosts and serves as the prior of each. The verdict on a host
then counts for all its documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.shingles import BATCH_BYTES, mix, word_hashes
from storelens.llm.tables import stored
from storelens.operators.joins import hot_lookup_join, scan_position

LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of the words
MOST_SYMBOLS = 10  # per cent of the words
MOST_DUPLICATE_LINES = 10  # per cent of the words
WORD_LENGTHS = (2, 20)  # mean code points a word
WORST_RATE = 0.5
WINDOW = 3

BLANKS = bytes([0x20, *range(0x09, 0x0E)])
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Blanks are 0, every other byte counts one more than its code.
_CODES = np.arange(1, 257, dtype=np.uint64)
_CODES[list(BLANKS)] = 0
_STARTS_LETTER = (np.arange(256) & 0xC0) != 0x80  # all bytes but those that go on with a UTF-8 character
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def count_batch(texts: list[bytes]) -> np.ndarray:
    """The ``COUNTS`` of each UTF-8 text, a row each."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    codes = _CODES[data]
    starts, hashes = word_hashes(codes)
    owner = np.searchsorted(ends, starts, side="right")

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[np.concatenate([[0], ends])])

    repeated = np.zeros(len(starts), bool)
    if len(starts) >= WINDOW:
        last = len(starts) - WINDOW + 1
        inside = np.flatnonzero(owner[:last] == owner[WINDOW - 1 :])
        key = owner[inside].astype(np.uint64)
        for k in range(WINDOW):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + hashes[inside + k])
        _, which, times = np.unique(key, return_inverse=True, return_counts=True)
        again = inside[times[which.ravel()] > 1]
        for k in range(WINDOW):
            repeated[again + k] = True
    return np.stack([
        np.bincount(owner, minlength=len(texts)),
        per_text((codes != 0) & _STARTS_LETTER[data]),
        per_text(_IS_SYMBOL[data]),
        np.array([_repeated_lines(t) for t in texts]),
        np.bincount(owner[repeated], minlength=len(texts)),
    ], axis=1)


def _counted(texts: pa.Array) -> pa.Array:
    found, waiting, size = [np.zeros((0, len(COUNTS)), np.int64)], [], 0
    for text in texts.cast(pa.binary()):
        waiting.append(text.as_py() or b"")
        size += len(waiting[-1])
        if size >= BATCH_BYTES:
            found.append(count_batch(waiting))
            waiting, size = [], 0
    if waiting:
        found.append(count_batch(waiting))
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in np.concatenate(found).T], list(COUNTS))


def text_counts(text: Column) -> Column:
    """A struct of the ``COUNTS`` of a text column.

    Words are runs of anything but ASCII blanks; ``word_chars`` are their code
    points. ``n_dup_lines`` are lines with a word that equal an earlier line of the
    text, ``n_repeat_words`` the words that stand in a window of three words found
    twice or more in it. A null text has none of these.
    """


    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS))
    def counted(texts: pa.Array) -> pa.Array:
        return _counted(texts)

    return counted(text)


def base_failure() -> Column:
    """Whether a text is too short or repeats itself too much to be kept at all."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def rule_failure() -> Column:
    """Whether a text fails any rule that tells on its host; a single such text may still be good."""
    words = F.col("n_words")
    return (
        base_failure()
        | (100 * F.col("n_symbols") > MOST_SYMBOLS * words)
        | (100 * F.col("n_dup_lines") > MOST_DUPLICATE_LINES * words)
        | ~F.col("word_chars").between(WORD_LENGTHS[0] * words, WORD_LENGTHS[1] * words)
    )


def host_rates(judged: DataFrame) -> DataFrame:
    """Per ``host``, its documents ``n_docs``, those that fail, and ``host_rate``, the shrunk share of them.

    The prior has the mean of the hosts' shares. Its weight, in documents, follows from
    how far the shares differ beyond what chance explains; where they don't, every host
    gets the mean.
    """
    hosts = stored(
        judged.filter("host IS NOT NULL").groupBy("host").agg(
            F.count(F.lit(1)).alias("n_docs"), F.count(F.when(F.col("failed"), 1)).alias("n_failed")
        ),
        "host-failures",
    )
    share = F.col("n_failed") / F.col("n_docs")
    mean, spread, chance = hosts.agg(F.avg(share), F.var_pop(share), F.avg(1 / F.col("n_docs"))).first()
    certain = (mean or 0.0) * (1 - (mean or 0.0))
    beyond = (spread or 0.0) - certain * (chance or 0.0)
    if beyond <= 0:
        return hosts.withColumn("host_rate", F.lit(mean or 0.0))
    weight = max(certain / beyond - 1, 0.0)
    return hosts.withColumn("host_rate", (F.col("n_failed") + weight * mean) / (F.col("n_docs") + weight))


def judge_hosts(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source", worst_rate: float = WORST_RATE) -> DataFrame:
    """Judges every document by its text and by its host.

    Returns per row ``key``, the ``COUNTS``, ``base_failed``, ``host_rate`` and ``kept``: false
    if the text fails the base rules, or if more than ``worst_rate`` of its host's
    documents fail any rule, after shrinking. Documents of a null host are judged by
    their texts alone and have no ``host_rate``. Rows that repeat a key each return a row.
    Other columns are not read.
    """
    counted = docs.select(F.col(key).alias("_key"), F.col(host).alias("host"), text_counts(F.col(text)).alias("_c"))
    judged = stored(
        counted.select("_key", "host", "_c.*").withColumns({"base_failed": base_failure(), "failed": rule_failure()}), "text-counts"
    )
    rates = host_rates(judged).select("host", "host_rate")
    return hot_lookup_join(judged, rates, "host", "left", salt_by=scan_position()).select(
        F.col("_key").alias(key),
        *COUNTS,
        "base_failed",
        "host_rate",
        (~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= worst_rate)).alias("kept"),
    )
