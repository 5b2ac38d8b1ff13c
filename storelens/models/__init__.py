"""Spark ML models over review texts and catalogue listings.

Features are built with Spark ML transformers (tokenizer, count vectoriser,
normaliser, assembler, scaler) and models are fitted with Spark's
distributed optimisers, topics with numpy inside Spark tasks, so training
data never leaves the executors.
Held-out sets are chosen by a hash of the text or app name, without looking
at labels, so a text is either entirely held out or entirely trained on.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly over the session's shuffle partitions.

    Per-row model work (tokenising, inference) is CPU-bound; an input read
    as a handful of splits would run on a handful of cores.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def training_set(df: DataFrame) -> DataFrame:
    """Persist a training set for an iterative fit, spread over the shuffle partitions.

    Iterative optimisers scan their input once per iteration; a small input
    read as a few splits would otherwise keep most executors idle. Call
    ``unpersist()`` once the model is fitted.
    """
    return spread(df).persist(StorageLevel.MEMORY_AND_DISK)
