"""From raw documents to token ids: language, near copies, source mix, tokens.

``run`` applies the stages in turn. Each stage's result is written as Parquet
below the cluster's shared folder and read back, so a lost executor repeats no
earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.bpe import code_texts
from storelens.llm.language import language_of, train_language_model
from storelens.llm.mixing import mix_sources
from storelens.llm.near_duplicates import near_duplicate_components
from storelens.llm.tables import stored

ARROW_BYTES = 4 << 20


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Each document as the struct ``doc``, beside a ``row`` that only rows equal in every column share.

    Ids may be null or repeated, so they can't tell documents apart alone.
    """
    return docs.select(F.struct("doc_id", F.xxhash64(*docs.columns).alias("contents")).alias("row"), F.struct("*").alias("doc"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that get a language, which are those with a letter; a null ``lang`` becomes the predicted one.

    However unsure a prediction is, its document stays: the score depends on how many
    languages were learned, and texts in several languages score low. Without any
    labelled document there is nothing to learn from, and all that have a letter stay.
    """
    net = train_language_model(docs)
    if net is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    model = spark.sparkContext.broadcast(net)
    found = docs.withColumn("_found", language_of(model, F.col("text"))).filter("_found.score > 0")
    return found.withColumn("lang", F.coalesce("lang", "_found.lang_pred")).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Of equal rows one stays. Texts without words are no copies of each other.
    """
    rows = with_row_ids(docs)
    kept = near_duplicate_components(rows.select("row", "doc.text"), key="row").filter("kept").select("row")
    return rows.join(kept, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the source mix, repeated as often as it takes them.

    Equal rows are taken as often as the mix takes all of them together.
    """
    rows = with_row_ids(docs)
    taken = mix_sources(rows.select("row", "doc.text", "doc.source"), key="row").filter("copies > 0")
    copies = taken.groupBy("row").agg(F.sum("copies").cast("int").alias("copies"))
    return (
        rows.join(copies, "row")
        .dropDuplicates(["row"])
        .select("doc", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with a check that they decode to it. A null text has no ids and decodes to an empty one.

    Texts go to the Python workers in Arrow batches of at most ``ARROW_BYTES``. Spark's
    own limit is a number of rows, which long texts turn into hundreds of megabytes. The
    setting stays on the session, as the stage runs only when its result is written.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BYTES)
    coded = code_texts(docs.select("doc_id", "lang", "source", "text"))
    exact = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return coded.select("doc_id", "lang", "source", "token_ids", exact.alias("decodes"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("source mixing", mix_to_weights),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the ``documents`` table of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
