"""Conversation trie, host-level quality and spelling variants against plain Python. All texts are made up."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from storelens.llm.conversation_trie import conversation_trie
from storelens.llm.host_quality import COUNTS, judge_hosts, text_counts
from storelens.llm.spelling import spelling_variants, text_words, word_counts

TURNS = "conv_id long, turn int, role string, text string, depth int, node int, path int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _trie(talks):
    """Per path of turns: smallest member, depth, the parent's smallest member, members, children, leaves, saved words."""
    nodes = defaultdict(list)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(-1 if conv is None else conv)
    rows = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        saved = sum((len(nodes[p]) - 1) * len(WORD.findall(p[-1][1])) for p in below if p)
        parent = min(nodes[path[:-1]]) if path else None
        rows.append((min(members), len(path), parent, len(members), len(children), len(leaves), saved))
    return sorted(rows, key=repr)


def _rows(nodes):
    found = [(-1 if r.conv_id is None else r.conv_id, r.depth, -1 if r.parent_conv_id is None and r.depth else r.parent_conv_id, *r[4:]) for r in nodes.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens").collect()]
    return sorted(found, key=repr)


def test_trie_equals_brute_force(spark):
    rng = random.Random(5)
    talks, rows = {}, []
    for conv in range(120):
        size = rng.choice([1, 2, 3, 3, 5, 12])
        talks[conv] = [(rng.choice(["user", "assistant"]), rng.choice(["a b", "c", "", "d e f"])) for _ in range(size)]
        if conv % 4 == 1:  # a copy, or one that goes on where another ends
            talks[conv] = talks[conv - 1] + talks[conv][: rng.randint(0, 2)]
        rows += [(conv, turn, *part, 1, 1, 1) for turn, part in enumerate(talks[conv])]
    talks[500] = []
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    nodes, ends = conversation_trie(spark.createDataFrame(rows, TURNS), ids)
    assert _rows(nodes) == _trie(talks)
    last = {r.conv_id: r.depth for r in ends.join(nodes.select("node", "depth"), "node").collect()}
    assert last == {conv: len(turns) for conv, turns in talks.items()}


def test_trie_of_odd_turns(spark):
    rows = [(None, 0, None, None), (None, 1, "user", "x"), (3, None, "", ""), (3, 1, "user", "x"), (4, 0, "user", "w " * 9000), (4, 0, "user", "w " * 9000)]
    nodes, _ = conversation_trie(spark.createDataFrame([(*r, 1, 1, 1) for r in rows], TURNS))
    long = ("user", "w " * 9000)
    assert _rows(nodes) == _trie({None: [("", ""), ("user", "x")], 3: [("", ""), ("user", "x")], 4: [long, long]})
    nodes, ends = conversation_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == ends.count() == 0


def _counts(text):
    words = WORD.findall(text or "")
    places = defaultdict(list)
    for k in range(len(words) - 2):
        places[tuple(words[k : k + 3])].append(k)
    repeated = {k + j for found in places.values() if len(found) > 1 for k in found for j in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_text_counts_equal_plain_python(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\t", "ä ö\nä ö\n ä ö", "a a a a a", "a b c a b", "x" * 90000, "z " * 40000]
    texts += ["".join(rng.choices(["a", "b", "é", "漢", "#", " ", " ", "\n", "\t", " "], k=rng.randint(1, 80))) for _ in range(300)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", text_counts(F.col("text")).alias("c"))
    assert [r for r in rows.collect() if tuple(r.c) != _counts(r.text)] == []


def test_bad_hosts_lose_their_good_documents(spark):
    good = " ".join(f"w{k}" for k in range(80))
    rows = [(k, good if k % 20 else "short", f"good{k % 7}", "x") for k in range(700)]
    rows += [(1000 + k, good if k % 10 == 0 else "buy now", "bad", "x") for k in range(200)]
    rows += [(2000, "short", "new", "x"), (2001, good, "new", "x"), (2002, good, None, "x"), (2002, good, None, "x"), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, host string")
    judged = judge_hosts(docs)
    assert judged.columns == ["doc_id", *COUNTS, "base_failed", "host_rate", "kept"] and judged.count() == len(rows)
    kept = {r.doc_id for r in judged.filter("kept").collect()}
    assert kept == {k for k in range(700) if k % 20} | {2001, 2002}
    rates = {r.source: r.host_rate for r in docs.join(judged, "doc_id").select("source", "host_rate").distinct().collect()}
    assert rates["bad"] > 0.8 and 0.1 < rates["new"] < 0.5 and rates[None] is None  # one of two texts failed, which says little
    assert judge_hosts(docs.limit(0)).count() == 0


def _variants(counts, ratio=10):
    near = {w: set() for w in counts}
    cut = defaultdict(set)
    for w in counts:
        for k in range(len(w)):
            cut[w[:k], w[k + 1 :]].add(w)
            if (shorter := w[:k] + w[k + 1 :]) in counts:
                near[w].add(shorter)
                near[shorter].add(w)
    for group in cut.values():
        for w in group:
            near[w] |= group - {w}
    best = {w: min(others, key=lambda x: (-counts[x], x)) for w, others in near.items() if others}
    form = {w: b for w, b in best.items() if counts[b] >= ratio * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(7)
    counts = {"".join(rng.choices("abé", k=rng.randint(1, 7))): rng.choice([1, 2, 3, 40, 700, 9000]) for _ in range(900)}
    counts |= {"": 5, "aaaaaaaaaaaaaaaaaaaa": 2, "aaaaaaaaaaaaaaaaaaa": 50, "z" * 3000: 1, "z" * 2999: 10}
    table = spark.createDataFrame([(w, n, 1, 1) for w, n in counts.items()], "word string, n int, ends int, skips int")
    rows = spelling_variants(table).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == _variants(counts)
    assert len(rows) == len(counts) and spelling_variants(table.limit(0)).count() == 0


def test_words_of_texts(spark):
    texts = ["Straße STRASSEN, straßen-bahnhof x7abcdefgh ÀÉÎÕÜÿß", None, "", "short", "straßen strassen"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    words = docs.select(F.explode(text_words(F.col("text"))).alias("word"))
    assert sorted(r.word for r in words.collect()) == ["abcdefgh", "bahnhof", "strassen", "strassen", "straßen", "straßen", "ÀÉÎÕÜÿß"]
    assert {tuple(r) for r in word_counts(words).collect()} == {("strassen", 2), ("straßen", 2)}
