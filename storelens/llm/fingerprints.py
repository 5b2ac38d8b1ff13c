"""Fingerprints of texts that follow the edit distance (Order MinHash).

A text's k-mers are its runs of ``WORDS_IN_KMER`` words. Repeats of a k-mer are
told apart by an occurrence number, and every numbered k-mer gets a random rank.
The ranks fall into ``BUCKETS`` buckets; each bucket selects its two lowest
ranked k-mers, puts them in the order in which they stand in the text and hashes
the pair. So a fingerprint changes where words are replaced, and also where the
same words are moved about. Two fingerprints are as alike as the share of
buckets in which they agree.

Everything is a Spark SQL expression on one row. K-mers are longs, rank or hash
in the upper 40 bits and position in the lower 24, so sorting them is cheap and
brings equal k-mers together in text order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS_IN_KMER = 3
BUCKET_BITS = 6
BUCKETS = 1 << BUCKET_BITS
POSITION_BITS = 24


def _packed(value: Column, position: Column) -> Column:
    """``value``'s lower 40 bits above ``position``."""
    return F.shiftleft(value, POSITION_BITS).bitwiseOR(position.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)))


def _value(packed: Column) -> Column:
    return F.shiftright(packed, POSITION_BITS)


def _position(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit((1 << POSITION_BITS) - 1))


def _bucket(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, 64 - BUCKET_BITS)


def add_fingerprint(docs: DataFrame, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of every whole text, a string of 8 hex digits a filled bucket.

    Equal texts have equal fingerprints; null counts as empty. A text of fewer
    words than a k-mer still has k-mers, cut off at its end. A column already
    called ``fingerprint`` is replaced.
    """
    words, kmers, runs, ranks, lowest = (f"_{fingerprint}_{x}" for x in ("words", "kmers", "runs", "ranks", "lowest"))

    def hashed(word: Column, i: Column) -> Column:
        return _packed(F.xxhash64(word, *[F.get(words, i + k) for k in range(1, WORDS_IN_KMER)]), i.cast("long"))

    def numbered(start: Column, run: Column) -> Column:
        """The k-mers of one run of equal ones, each with a rank from k-mer and occurrence number."""
        after = F.coalesce(F.get(runs, run + 1), F.size(kmers))
        return F.transform(
            F.slice(kmers, start + 1, after - start), lambda x, n: _packed(F.xxhash64(_value(x), n), _position(x))
        )

    def differs(array: str, part, i: Column) -> Column:
        return (i == 0) | (part(F.get(array, i)) != part(F.get(array, i - 1)))

    def pair(i: Column) -> Column:
        """Bucket number and hash of the bucket's two lowest k-mers in text order."""
        one, two = F.get(ranks, i), F.get(ranks, i + 1)
        alone = two.isNull() | (_bucket(one) != _bucket(two))
        both = F.when(_position(one) < _position(two), F.xxhash64(_value(one), _value(two))).otherwise(
            F.xxhash64(_value(two), _value(one))
        )
        code = F.when(alone, F.xxhash64(_value(one))).otherwise(both)
        return F.lpad(F.hex(F.shiftleft(_bucket(one), 24).bitwiseOR(code.bitwiseAND(F.lit((1 << 24) - 1)))), 8, "0")

    def places(array: str) -> Column:
        return F.sequence(F.lit(0), F.size(array) - 1)

    return (
        docs.withColumn(words, F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"))
        .withColumn(kmers, F.sort_array(F.transform(words, hashed)))
        .withColumn(runs, F.filter(places(kmers), lambda i: differs(kmers, _value, i)))
        .withColumn(ranks, F.sort_array(F.flatten(F.transform(runs, numbered))))
        .withColumn(lowest, F.filter(places(ranks), lambda i: differs(ranks, _bucket, i)))
        .withColumn(fingerprint, F.array_join(F.transform(lowest, pair), ""))
        .drop(words, kmers, runs, ranks, lowest)
    )


def likeness(one: Column, other: Column) -> Column:
    """Share of filled buckets in which two fingerprints agree, 0 to 1; null if either is null."""

    def codes(fingerprint: Column) -> Column:
        return F.regexp_extract_all(fingerprint, F.lit("(.{8})"), F.lit(1))

    def buckets(fingerprint: Column) -> Column:
        return F.transform(codes(fingerprint), lambda code: F.left(code, F.lit(2)))

    alike = F.size(F.array_intersect(codes(one), codes(other))) / F.size(F.array_union(buckets(one), buckets(other)))
    return F.when(one == other, F.lit(1.0)).otherwise(alike)
