"""The corpus pipeline's stages on small made-up documents, odd rows included."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from storelens.llm import bpe

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, doc string, copies string, score string"
WORDS = {"en": "the house and of water with this from that have".split(), "de": "das haus und von wasser mit diesem aus wir haben".split()}


@pytest.fixture(scope="module")
def docs(spark):
    """Two invented languages' worth of texts, then null ids, repeated ids, repeated rows and texts without words."""
    rng = random.Random(3)

    def text(lang, words=60):
        return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "en"]) for _ in range(words))

    rows = [(n, text(lang), lang, f"source {n % 3}") for n, lang in enumerate(["en", "de"] * 40)]
    rows += [(None, text("en"), None, None), (None, text("de"), "de", None), (7, text("en"), "en", "source 1")]
    rows += [rows[5], rows[5], (900, rows[6][1] + " end", "en", "source 0"), (901, text("en", 20_000), "en", "source 2")]
    rows += [(902, None, "en", "source 0"), (903, "", "en", "source 0"), (904, " \n", "en", None), (905, "12 + 34", "en", None), (None,) * 4]
    return spark.createDataFrame([(*r, 1, "r", "d", "c", "s") for r in rows], DOCS)


def found(df):
    return sorted((r.doc_id or -1, r.text or "") for r in df.collect())


def test_only_texts_without_a_language_go(spark, docs):
    assert found(pipeline.keep_known_languages(spark, docs, "")) == found(docs.filter("text RLIKE '[a-z]'"))
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert found(pipeline.keep_known_languages(spark, unlabelled, "")) == found(docs.filter("text RLIKE '[a-z]'"))


def test_texts_in_many_languages_stay(spark):
    """Eight invented languages with letters of their own, and a text that changes between all of them."""
    rng = random.Random(6)
    letters = ["abc", "def", "ghi", "jkl", "mno", "pqr", "stu", "vwx"]

    def text(lang, words):
        return " ".join("".join(rng.choices(lang, k=5)) for _ in range(words))

    rows = [(n, text(lang, 60), lang) for n, lang in enumerate(letters * 20)]
    rows.append((900, " ".join(text(lang, 300) for lang in letters), None))
    rows += [(1000 + n, text(lang, 60), None) for n, lang in enumerate(letters)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = pipeline.keep_known_languages(spark, docs, "").collect()
    assert len(kept) == len(rows)
    assert {r.doc_id - 1000: r.lang for r in kept if r.doc_id >= 1000} == dict(enumerate(letters))  # predicted


def test_one_of_each_group_of_copies_stays(spark, docs):
    left = pipeline.keep_one_of_near_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert found(left) == found(docs.filter("doc_id IS NULL OR doc_id != 900").distinct())


def test_mix_repeats_whole_documents(spark, docs):
    mixed = pipeline.mix_to_weights(spark, docs, "")
    assert mixed.columns == docs.columns
    rows, taken = found(docs), found(mixed)
    assert set(taken) <= set(rows) and all(taken.count(row) <= 3 * rows.count(row) for row in set(taken))
    words = sum(len(text.split()) for _, text in rows if len(text) < 10_000)
    assert sum(len(text.split()) for _, text in taken) > words / 2


def test_every_text_decodes(spark, docs):
    coded = pipeline.tokenize(spark, docs, "").collect()
    assert len(coded) == docs.count() and all(r.decodes for r in coded)


def test_long_texts_are_encoded_in_parts():
    """A worker holds the ids of about ``BATCH_CHARS`` bytes of text, not those of a whole Arrow batch."""
    texts = pa.array(["word " * 20_000, None, ""] * 50 + ["x" * 3 * bpe.BATCH_CHARS, "end"])
    parts = list(bpe._parts(texts))
    assert pa.concat_arrays(parts).equals(texts)
    assert all(sum(len(t or "") for t in part[1:].to_pylist()) < bpe.BATCH_CHARS for part in parts)


def test_empty_table(spark, docs):
    empty = docs.limit(0)
    assert all(stage(spark, empty, "").count() == 0 for _, stage in pipeline.STAGES)
