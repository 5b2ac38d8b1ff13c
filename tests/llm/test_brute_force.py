"""Corpus operators against plain versions of the same methods. All rows are made up."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from storelens.llm import next_rows
from storelens.llm.fingerprints import BUCKETS, WORDS_IN_KMER, add_fingerprint
from storelens.llm.language import FILTERS, WIDTHS, WINDOW, ByteConvNet
from storelens.llm.mixing import mix_sources, source_targets
from storelens.llm.url_filter import GRAMS, character_grams


def test_network_answers_equal_a_plain_convolution():
    rng = np.random.default_rng(3)
    net = ByteConvNet(["aa", "bb", "cc"])
    windows = rng.integers(0, 256, (5, WINDOW), np.uint8)
    windows[1, 40:] = 0
    for window, found in zip(windows, net.predict(windows)):
        one_hot = np.eye(256)[window]
        strongest = [
            max((one_hot[i : i + width] * table[:, :, f]).sum() for i in range(WINDOW - width + 1))
            for width, table in zip(WIDTHS, net.filters)
            for f in range(FILTERS)
        ]
        odds = np.exp(np.array(strongest) @ net.weights + net.bias)
        assert found == pytest.approx(odds / odds.sum(), abs=1e-5)


def _hash(*values) -> int:
    """The engine's 64-bit hash of strings, 64-bit and (given as ``np.int32``) 32-bit integers."""
    code = 42
    for v in values:
        body = v.encode() if isinstance(v, str) else int(v).to_bytes(4 if isinstance(v, np.int32) else 8, "little", signed=True)
        code = xxhash.xxh64_intdigest(body, code)
    return code


def _signed40(code: int) -> int:
    code &= 2**40 - 1
    return code - 2**40 if code >= 2**39 else code


def _plain_fingerprint(text: str) -> dict[int, int]:
    """Bucket to hash of its two lowest ranked k-mers in text order."""
    words, seen, buckets = re.split(r"[\x20\x09-\x0D]+", text), {}, {}
    for place in range(len(words)):
        kmer = _signed40(_hash(*words[place : place + WORDS_IN_KMER]))
        seen[kmer] = seen.get(kmer, -1) + 1
        rank = _signed40(_hash(kmer, np.int32(seen[kmer])))
        buckets.setdefault((rank & (2**40 - 1)) * BUCKETS >> 40, []).append((rank, place))
    chosen = {b: sorted(sorted(found)[:2], key=lambda x: x[1]) for b, found in buckets.items()}
    return {b: _hash(*[rank for rank, _ in two]) & (2**24 - 1) for b, two in chosen.items()}


def test_fingerprints_equal_plain_order_minhash(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices("abcdefgh", k=n)) for n in (1, 2, 3, 9, 40, 300)] + ["", " a  b ", "x " * 50, "é ü 漢字 é ü 漢字"]
    rows = add_fingerprint(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    for row in rows:
        codes = [int(row.fingerprint[i : i + 8], 16) for i in range(0, len(row.fingerprint), 8)]
        assert {c >> 24: c & (2**24 - 1) for c in codes} == _plain_fingerprint(row.text), row.text


@pytest.mark.parametrize("start", [0, -50, 2**60])
def test_next_rows_equal_sorting(spark, monkeypatch, start):
    monkeypatch.setattr(next_rows, "RANGE_BYTES", 40)
    ids = random.Random(start).sample(range(start, start + 900), 300)
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids], "id long, text string")
    found = {r.id: r.next_text for r in next_rows.with_next_row(rows, "id", ["text"]).collect()}
    ids.sort()
    assert found == {i: f"t{after}" for i, after in zip(ids, [*ids[1:], ids[0]])}


def test_next_rows_of_odd_tables(spark):
    def found(*rows):
        table = spark.createDataFrame(list(rows), "id long, text string")
        return sorted((tuple(r) for r in next_rows.with_next_row(table, "id", ["text"]).collect()), key=repr)

    assert found() == [] and found((5, "a")) == [(5, "a", "a")]
    assert found((5, "a"), (7, None)) == [(5, "a", None), (7, None, "a")]
    assert [r[:2] for r in found((None, "n"), (5, "a"), (7, "b"))] == [(5, "a"), (7, "b"), (None, "n")]


def _plain_targets(sizes: list[int], weights: list[int]) -> list[float]:
    """Shares by weight; what exceeds three times a source is shared again until nothing does."""
    targets, open_sources, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_sources:
        total = sum(weights[i] for i in open_sources)
        over = {i for i in open_sources if left * weights[i] / total > 3 * sizes[i]}
        for i in over or open_sources:
            targets[i] = 3.0 * sizes[i] if over else left * weights[i] / total
        left -= sum(targets[i] for i in over)
        open_sources = open_sources - over if over else set()
    return targets


def test_targets_and_copies_equal_plain_sharing(spark):
    rng = random.Random(9)
    for _ in range(3):
        sizes = [rng.choice([0, 3, 40, 1000, 50_000]) for _ in range(9)]
        table = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size long")
        found = [r.target for r in source_targets(table).orderBy("source").collect()]
        assert found == pytest.approx(_plain_targets(sizes, [1, 2, 3] * 3))
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', int(id % 37))").alias("text"), F.expr("if(id % 10 < 7, 'a', 'b')").alias("source"))
    for row in mix_sources(docs).collect():
        rate = row.target / row.source_size
        assert int(rate) <= row.copies <= int(rate) + 1 and row.taken == row.copies * row.size <= 3 * row.size


def test_character_grams_equal_slices(spark):
    urls = [("a.example.com", "/en/190"), ("", ""), ("b", "")]
    rows = spark.createDataFrame(urls, "host string, path string").select("host", "path", character_grams(F.col("host"), F.col("path")).alias("grams"))
    for host, path, grams in rows.collect():
        address = "^" + re.sub("[0-9]", "0", host + path) + "$"
        assert grams == [address[i : i + n] for n in GRAMS for i in range(max(1, len(address) - n + 1))]
