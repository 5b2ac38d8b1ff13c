"""Corpus operators against brute force, round trips and held-out accuracy. All texts are made up."""

import contextlib
import io
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storelens.llm import bpe, chat, embeddings, licenses, training_order
from storelens.llm.embeddings import near_vector_components
from storelens.llm.fingerprints import add_fingerprint, likeness
from storelens.llm.language import identify_language, train_language_model
from storelens.llm.mixing import mix_sources
from storelens.llm.near_duplicates import link_sets, near_duplicate_components
from storelens.llm.url_filter import Rule, judge_urls, train_url_model

DOCS = "doc_id long, text string, lang string, source string, token_ids string, size int, score int, copies int, _key int"
ODD_TEXTS = [None, "", "   \n\t ", "one", "Ünï çødé 漢字 \U0001f600", "a b c d e f", "a b c d e f", "A B C D E F", "x " * 3000, "z" * 5000]


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec(bpe.read_ranks(bpe.default_ranks_path()))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, repeated rows, long texts, and columns named like results."""
    rows = [(i, t, None, None if i % 2 else "s", "taken", 7, 7, 7, 7) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None,) * 9], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=60) | st.text("ab \n'", max_size=60))
def test_encoding_equals_the_public_encoder(codec, text):
    known = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    assert codec.encode(text) == known.encode_ordinary(text)
    assert codec.decode(codec.encode(text)) == text.encode("utf-8")


def test_both_segment_trees_merge_alike(codec):
    rng = random.Random(1)
    pieces = ["".join(rng.choice("aetnrs") for _ in range(rng.randint(1, 250))).encode() for _ in range(200)]
    packed = codec.merge_pieces(pieces)
    assert [np.frombuffer(p, np.int32).tolist() for p in packed] == [bpe.merge_long_piece(p, codec.ranks) for p in pieces]


def test_words_met_once_are_not_remembered():
    """Made-up names, each in one text only, take no lasting memory; common words do."""
    coder = bpe.BytePairCodec(bpe.read_ranks(bpe.default_ranks_path()))
    texts = [f"the name{n} of the house" for n in range(2000)]
    assert [coder.decode(ids.tolist()).decode() for ids in coder.encode_batch(texts)] == texts
    assert set(coder._memo) == {"the", " of", " the", " house"}


def test_one_pass_codes_like_two(codec, odd, empty):
    rows = bpe.code_texts(odd).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, bpe.decode_ids(bpe.encode_texts(odd)).collect()))
    assert all(r.token_ids == codec.encode(r.text or "") and bytes(r.decoded) == (r.text or "").encode() for r in rows)
    assert bpe.code_texts(empty).count() == 0


def test_encoding_odd_rows(odd, empty):
    rows = bpe.decode_ids(bpe.encode_texts(odd)).collect()
    assert len(rows) == odd.count() and all(bytes(r.decoded) == (r.text or "").encode() for r in rows)
    assert bpe.decode_ids(bpe.encode_texts(empty)).count() == 0


def _shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    base = [[f"w{rng.randint(0, 400)}" for _ in range(rng.randint(1, 120))] for _ in range(30)]
    texts = []
    for words in base:
        for _ in range(rng.randint(1, 12)):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = f"new{rng.randint(0, 9)}"
            texts.append(" ".join(copy))
    sets, parent = [_shingles(t, 5) for t in texts], list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in range(len(sets)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    rows = near_duplicate_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), root(i), root(i) == i) for i in range(len(texts))
    }


def test_near_duplicates_of_odd_rows(odd, empty):
    rows = near_duplicate_components(odd).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == odd.count() and near_duplicate_components(empty).count() == 0
    assert [found[i].component_id for i in range(10)] == [0, 1, 2, 3, 4, 5, 5, 5, 8, 9]
    assert [found[i].n_shingles for i in range(6)] == [0, 0, 0, 1, 1, 2]


def test_links_reach_through_others():
    chain = [np.arange(k, k + 20, dtype=np.uint64) for k in range(0, 12, 2)]
    assert link_sets([*chain, np.arange(500, 520, dtype=np.uint64)], 80).tolist() == [0] * 6 + [6]


def test_mix_comes_near_its_targets(spark, odd, empty):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 60), f"s{min(i % 9, 4)}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id")
    sums = got.groupBy("source").agg(F.first("target"), F.sum("taken"), F.first("source_size"), F.sum("size")).collect()
    assert sum(r[1] for r in sums) == pytest.approx(sum(r[4] for r in sums))
    assert all(abs(r[1] - r[2]) <= 0.02 * r[1] and r[3] == r[4] and r[1] <= 3 * r[3] + 1e-6 for r in sums)
    assert sorted(mix_sources(docs).collect()) == sorted(mix_sources(docs.repartition(7)).collect())
    assert mix_sources(odd).count() == odd.count() and mix_sources(empty).count() == 0


def test_language_on_texts_not_seen(spark, odd, empty):
    words = {"aa": "the of and house water stone", "bb": "der und nicht straße wasser grün", "cc": "le des été pierre maison eau"}
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(words[k].split(), k=rng.randint(3, 90))), k) for i, k in enumerate(sorted(words) * 120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs.filter("doc_id % 4 > 0"))
    test = identify_language(docs.filter("doc_id % 4 = 0"), model)
    assert test.filter("lang = lang_pred").count() > 0.95 * test.count()
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(odd, model).collect()}
    assert found[0] == found[1] == found[2] == ("und", 0.0) and found[3][0] in words
    signs = spark.createDataFrame([("½ ² ① 7",), ("½ ª",)], "text string")
    assert [r.lang_pred == "und" for r in identify_language(signs, model).collect()] == [True, False]
    assert train_language_model(empty) is None and identify_language(odd, None).filter("lang_pred <> 'und'").count() == 0


@settings(max_examples=200, deadline=None)
@given(words=st.lists(st.sampled_from(["CC", "by", "-", "General", "public", "license", "all rights", "reserved", "v2", "GNU", "x", "é"]), max_size=30))
def test_phrases_are_found_everywhere(words):
    text = " ".join(words)
    found = licenses.LicenseScanner().scan(text)
    plain = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text))
    starts = [
        i for phrase in licenses.PHRASES for i in range(len(plain)) if plain[i : i + len(phrase.split())] == phrase.split()
    ]
    assert (found["n_words"], found["n_base"]) == (len(plain), len(starts))
    assert (found["first_word"], found["last_word"]) == (min(starts, default=None), max(starts, default=None))


def test_contained_detections_are_suppressed(odd, empty):
    scan = licenses.LicenseScanner().scan
    assert [d["label"] for d in scan("GNU General Public License, version 3")["detections"]] == ["gpl-3.0"]
    assert scan("SPDX-License-Identifier: MIT")["score"] == 1.0 and scan(None)["labels"] == ""
    assert licenses.find_licenses(odd).count() == odd.count() and licenses.find_licenses(empty).count() == 0


COMMON_NOTICES = """
apache-2.0 | Apache-2.0
apache-2.0 | Released under the Apache 2.0 license.
apache-2.0 | Licensed under the Apache License, Version 2.0 (the "License")
bsd-2-clause | BSD-2-Clause
bsd-3-clause | license: BSD-3-Clause
bsd-4-clause | All advertising materials mentioning features or use of this software must display the following
mpl-1.1 | MPL 1.1
mpl-2.0 | MPL 2.0
mpl-2.0 | This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
epl-1.0 | EPL-1.0
epl-2.0 | EPL-2.0
gpl-2.0 | GPL v2
gpl-2.0-or-later | GPL-2.0-or-later
gpl-3.0 | GPL-3.0
lgpl-2.1 | LGPL-2.1
lgpl-3.0 | LGPL v3
agpl-3.0 | AGPL-3.0-only
lgpl-2.1-or-later | under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1
gfdl-1.3 | GFDL 1.3
cddl-1.0 | CDDL-1.0
eupl-1.2 | EUPL-1.2
artistic-2.0 | Artistic-2.0
bsl-1.0 | BSL-1.0
busl-1.1 | BUSL-1.1
sspl-1.0 | SSPL v1
elastic-2.0 | Elastic-2.0
osl-3.0 | OSL-3.0
afl-3.0 | AFL-3.0
ofl-1.1 | SIL OFL 1.1
odbl-1.0 | ODbL-1.0
zpl-2.1 | ZPL 2.1
ms-pl | MS-PL
cc-by-sa-2.5 | CC BY-SA 2.5
cc-by-nc-sa-4.0 | https://creativecommons.org/licenses/by-nc-sa/4.0/
mit | License: MIT
isc | Permission to use, copy, modify, and distribute this software for any purpose with or without fee
zlib | Altered source versions must be plainly marked as such
json | The Software shall be used for Good, not Evil.
cc0-1.0 | has waived all copyright and related or neighboring rights
"""


@pytest.mark.parametrize("line", COMMON_NOTICES.strip().splitlines())
def test_common_notices_name_their_license(line):
    label, notice = line.split(" | ")
    found = licenses.LicenseScanner().scan(f"See below. {notice} Thanks")["detections"]
    assert label in [d["label"] for d in found]


def test_fingerprints_follow_edits(spark, odd, empty):
    rng = random.Random(5)
    words = [f"w{rng.randint(0, 999)}" for _ in range(400)]
    texts = [words, words[:380] + ["new"] * 20, words[200:] + words[:200], words[:200] + ["y"] * 200, rng.sample(words, 400)]
    docs = add_fingerprint(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    first = docs.filter("doc_id = 0").first().fingerprint
    near = [r[1] for r in docs.select("doc_id", likeness(F.lit(first), F.col("fingerprint"))).orderBy("doc_id").collect()]
    assert near[0] == 1.0 and near[1] > 0.7 and near[1] > near[3] > near[4] and near[2] < 0.9
    prints = {r.doc_id: r.fingerprint for r in add_fingerprint(odd).collect()}
    assert prints[0] == prints[1] and prints[5] == prints[6] and add_fingerprint(empty).count() == 0


def test_longest_rule_wins(spark):
    rules = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/")]
    urls = ["http://WWW.example.com/en/1?x", "https://a.example.com/en/", "http://example.com#/en/", "http://bad-example.com/en/",
            "http://best-casino.example.org/", "http://garden.example.org/", None, "", "no scheme"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    rows = judge_urls(pages, rules, train_url_model(spark)).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in rows[:6]] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), (None, rows[2].verdict), ("com/", "allow"), (None, "block"), (None, "allow")
    ]
    assert all((r.host, r.path) == ("", "") for r in rows[6:])
    assert judge_urls(pages.limit(0), rules, train_url_model(spark)).count() == 0


# Made-up names that the classifier has not seen, half of them unwanted.
UNSEEN_NAMES = {
    "block": "lucky-casinos royalpoker sportsbetting247 hotporn-videos buy-viagra-cheap adultdating bingo-palace megajackpots "
             "torrents-bay keygens-download nudecams slotsparadise spammers-list online-roulette-king scamcoins",
    "allow": "london-museums cityweather tennis-lessons old-town-bakery cookingwithanna historytoday springflowers "
             "carpenters-guild jazzmusic poetry-corner village-school smallbusiness-advice mountainbikes law-library familydoctors",
}


def test_names_not_seen(spark):
    """Harmless names pass; of unwanted ones those are blocked that resemble a learnt word, most of them."""
    rows = [(f"https://{name}.example.org/a/1", verdict) for verdict, names in UNSEEN_NAMES.items() for name in names.split()]
    judged = judge_urls(spark.createDataFrame(rows, "url string, want string"), [], train_url_model(spark))
    right = {r.want: r["count"] for r in judged.filter("verdict = want").groupBy("want").count().collect()}
    assert right["block"] >= 11 and right["allow"] >= 14, right


@settings(max_examples=300, deadline=None)
@given(text=st.lists(st.sampled_from([*chat.CONTROL, "<", "[", "\\", "|im_end|>", "/s>", "a", "\n"])).map("".join))
def test_escaping_is_reversible(text):
    safe = chat.escape(text)
    assert chat.unescape(safe) == text and not any(c in safe for c in chat.CONTROL)


def test_conversations_read_back_and_share_beginnings(spark, monkeypatch):
    same = [("system", "be brief"), ("user", "hi </s> <|im_end|>\n")]
    talks = {i: [*same, ("assistant", f"answer {i % 7}")][: 3 - (i % 5 == 0)] for i in range(200)}
    talks[300] = [("assistant", ""), ("a\nb\\", "odd role")]
    rows = [(i, n, role, text, "x") for i, turns in talks.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, None, None, None, None)], "conv_id long, turn long, role string, text string, turns string")
    packs = chat.pack_conversations(turns)
    read = {r.conv_id: r for r in chat.read_conversations(packs).collect()}
    assert {i: [tuple(t) for t in read[i].turns] for i in talks} == talks
    assert all(read[i].learnt == [t for role, t in turns if role == "assistant"] for i, turns in talks.items())
    assert [tuple(t) for t in read[None].turns] == [("", "")] and len(read) == len(talks) + 1
    for pack in packs.collect():
        assert len(pack.turns) <= 14 and len(pack.token_ids) == len(pack.position_ids)
        for turn in pack.turns:
            before = sum(x.end - x.start for x in turn.visible)
            assert pack.position_ids[turn.start : turn.end] == list(range(before, before + turn.end - turn.start))
    assert chat.pack_conversations(turns.limit(0)).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(60, 32))
    x = np.concatenate([c + rng.normal(scale=s, size=(8, 32)) for c, s in zip(centres, np.linspace(0.02, 0.25, 60))]).astype(np.float32)
    x[5] = x[4]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    bad = [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [None] * 32), (904, [1.0]), (905, [])]
    rows = near_vector_components(spark.createDataFrame([*enumerate(x.tolist()), *bad], "vec_id long, embedding array<float>")).collect()
    found = {r.vec_id: r for r in rows}
    assert len(found) == len(x) + len(bad) and all(found[i].n_links == 0 and found[i].kept for i, _ in bad)
    counts = np.array([found[i].n_links for i in range(len(x))])
    assert (counts <= links.sum(axis=1) - 1).all() and counts.sum() >= 0.9 * (links.sum() - len(x))
    assert near_vector_components(spark.createDataFrame(bad, "vec_id long, embedding array<float>").limit(2)).count() == 2


@pytest.mark.parametrize("common", [0.0, 0.7])
def test_hardly_any_vector_link_is_missed(spark, common):
    """Pairs barely close enough, of vectors around the origin or around a common mean."""
    rng = np.random.default_rng(8)
    x = rng.normal(size=(3000, 64)) / 8 * np.sqrt(1 - common**2) + common * np.eye(64)[0]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    away = rng.normal(size=x.shape)
    away -= (away * x).sum(axis=1, keepdims=True) * x
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    cosine = rng.uniform(0.9501, 0.97, size=(len(x), 1))
    x = np.concatenate([x, cosine * x + np.sqrt(1 - cosine**2) * away])
    links = (x @ x.T >= 0.95).sum(axis=1) - 1
    rows = near_vector_components(spark.createDataFrame([*enumerate(x.tolist())], "vec_id long, embedding array<double>")).collect()
    found = np.array([r.n_links for r in sorted(rows)])
    assert (found <= links).all() and found.sum() >= 0.995 * links.sum(), found.sum() / links.sum()


@pytest.mark.parametrize("count, grouped, size", [(2, 2, 64), (10, 10, 64), (2000, 1800, 64), (400, 360, 16)])
def test_links_in_one_crowded_direction_are_found(spark, count, grouped, size):
    rng = np.random.default_rng(12)
    x = rng.normal(size=(count, size))
    x[:grouped] = rng.normal(size=size) + 0.17 * x[:grouped]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    rows = near_vector_components(spark.createDataFrame([*enumerate(x.tolist())], "vec_id long, embedding array<double>")).collect()
    found = np.array([r.n_links for r in sorted(rows)])
    assert links.sum() > 0.5 * grouped * (grouped - 1)
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum(), found.sum() / links.sum()


@pytest.mark.parametrize("size", [3, 16, 48])
def test_short_vectors_spread_over_every_table(size):
    x = np.random.default_rng(9).normal(size=(2000, size))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    for rotation in embeddings.learn_rotations(x, 0.95):
        bits = (x - rotation.mean) @ rotation.projection >= 0
        for piece in np.split(bits, range(16, 64, 16), axis=1):
            assert np.unique(piece, axis=0, return_counts=True)[1].max() < len(x) / 10


def test_vectors_link_within_each_length(spark):
    x = np.random.default_rng(10).normal(size=(40, 24))
    rows = [(i, v[:size].tolist()) for i, (v, size) in enumerate((v, size) for size in (24, 24, 24, 16, 16) for v in x)]
    rows = [(i, [c * (1 + i % 3) for c in v]) for i, v in rows] + [(900, [1.0] * 5)]
    found = near_vector_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    want = {i: (2, i % 40) if i < 120 else (1, 120 + i % 40) for i in range(200)} | {900: (0, 900)}
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want


def test_vectors_with_null_or_repeated_keys_stay_apart(spark):
    x, y, z = np.eye(8)[:3].tolist()
    near = [1.0, 0.1, *[0.0] * 6]
    rows = [(None, None), (None, x), (7, near), (7, y), (7, [0.0] * 8), (3, y), (None, z), (None, z)]
    found = near_vector_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    want = [(None, 0, None), (None, 1, 7), (7, 1, 7), (7, 1, 3), (7, 0, 7), (3, 1, 3), (None, 1, None), (None, 1, None)]
    assert sorted(map(str, want)) == sorted(str((r.vec_id, r.n_links, r.component_id)) for r in found)


@pytest.mark.parametrize("count", [1, 2, 3, 100, 4097])
def test_slots_are_a_permutation(count):
    slots = [training_order.permuted(np.arange(count), count, key).tolist() for key in (1, 2)]
    assert all(sorted(s) == list(range(count)) for s in slots) and (count < 10 or slots[0] != slots[1])


def test_shards_hold_every_text_in_slot_order(spark, odd, codec, tmp_path):
    folder = str(tmp_path / "shards")
    rows = training_order.write_training_order(odd.repartition(3), folder, length=16, shard_sequences=50).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    stored, texts = {}, []
    for shard in {r.shard for r in rows}:
        (name,) = [f for f in os.listdir(f"{folder}/shard={shard}") if f.startswith("part")]
        with open(f"{folder}/shard={shard}/{name}", "rb") as file:
            for n, tokens in enumerate(training_order.read_shard(file.read(), length=16)):
                stored[50 * shard + n] = tokens
    mark = len(codec.ranks)
    for row in rows:
        assert row.byte_offset == row.slot % 50 * 33 and 0 < row.n_tokens <= 16
        texts += stored[row.slot][: row.n_tokens].tolist()
    assert texts.count(mark) == odd.count()
    want = sorted(t for (text,) in odd.select("text").collect() for t in codec.encode(text or ""))
    assert sorted(t for t in texts if t != mark) == want
    assert training_order.write_training_order(odd.limit(0)).count() == 0


def test_shards_are_written_without_all_shuffle_files_at_once(spark, tmp_path, monkeypatch):
    """Made-up texts. Each pass writes only its own shards, and Spark removes its shuffle files afterwards."""
    passes, repartition = [], type(spark.range(0)).repartition

    def noted(df, *by):
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            df.explain()
        assert plan.getvalue().count("ArrowEvalPython") == 1  # one Python worker a task
        passes.append(({r.shard for r in df.select("shard").collect()}, spark.conf.get(training_order.REMOVE_SHUFFLE_FILES)))
        return repartition(df, *by)

    monkeypatch.setattr(type(spark.range(0)), "repartition", noted)
    before = spark.conf.get(training_order.REMOVE_SHUFFLE_FILES)
    docs = spark.range(300).selectExpr("id AS doc_id", "repeat('some words ', 20) AS text")
    rows = training_order.write_training_order(docs, str(tmp_path / "shards"), length=16, shard_sequences=50).collect()
    shards = {r.shard for r in rows}
    assert len(passes) == training_order.PASSES and set().union(*(p for p, _ in passes)) == shards
    assert sum(len(p) for p, _ in passes) == len(shards) and all(removing == "true" for _, removing in passes)
    assert max(len(p) for p, _ in passes) <= len(shards) / training_order.PASSES + 1
    assert spark.conf.get(training_order.REMOVE_SHUFFLE_FILES) == before
