"""Corpus jobs over the tables of a data folder, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.bpe import code_texts
from storelens.llm.embeddings import near_vector_components
from storelens.llm.host_quality import COUNTS, judge_hosts
from storelens.llm.language import identify_language, train_language_model
from storelens.llm.licenses import find_licenses
from storelens.llm.mixing import mix_sources
from storelens.llm.near_duplicates import near_duplicate_components
from storelens.llm.training_order import write_training_order
from storelens.llm.url_filter import Rule, judge_urls, train_url_model
from storelens.sources.tables import load_table

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its token count and digests of its token ids and of the bytes that they decode to."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = code_texts(docs)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its group of near copies (shingles of four words, 80 % in common)."""
    return near_duplicate_components(load_table(spark, data_dir, "documents"), words=4, percent=80)


def held_out(key: Column) -> Column:
    """A fixed fifth of all documents that models do not learn from."""
    return F.crc32(key.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the language predicted by a model that learned from the documents not held out."""
    docs = load_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~held_out(F.col("doc_id"))))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words a mix of all sources takes."""
    return mix_sources(load_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the licence phrases and licences that its text names."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_licenses(docs).select("doc_id", "licenses.*")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, whether its address is allowed or blocked, and by which rule."""
    pages = load_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES, train_url_model(spark)).select("page_id", "host", "path", "rule", "verdict")


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector, its number of near copies (cosine 0.95 or more) and the group that they form."""
    return near_vector_components(load_table(spark, data_dir, "embeddings"), cosine=0.95)


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as shards in training order; per sequence, its place and its documents."""
    return write_training_order(load_table(spark, data_dir, "documents")).withColumnRenamed("keys", "doc_ids")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the counts behind its quality rules, and whether it and its source pass them."""
    judged = judge_hosts(load_table(spark, data_dir, "documents"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "host_rate")
