"""Topics of word-count vectors: latent Dirichlet allocation by online variational Bayes.

Each pass finds the topic mix of every text under the current topics, adds up
which topic each word was used for, and moves the topics towards these sums.
Spark deals out the texts and adds up the sums; within a task numpy works on
many texts at once, since a review has too few words to be worth a call of
its own. Only the topics, a row of ``k`` weights for each word of the
vocabulary, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEARNING_OFFSET, LEARNING_DECAY = 1024, 0.51  # the first passes count as little as the later ones
TOLERANCE = 1e-3  # mean change of a text's topic weights at which they are settled
STEPS = 5  # between two looks at which texts are settled
TEXTS_AT_ONCE = 1024  # their arrays fit the processor's cache


def digamma(x: np.ndarray) -> np.ndarray:
    """Derivative of the logarithm of the gamma function, for positive numbers."""
    u = x * (x + 5)
    below = (2 * x + 5) * ((3 * u + 20) * u + 24) / (u * (u + 4) * (u + 6))  # 1 / x + ... + 1 / (x + 5)
    x = x + 6
    square = 1 / (x * x)
    return np.log(x) - 0.5 / x - square * (1 / 12 - square * (1 / 120 - square * (1 / 252 - square / 240))) - below


def trigamma(x: np.ndarray) -> np.ndarray:
    """Derivative of :func:`digamma`."""
    below = sum(1 / (x + n) ** 2 for n in range(6))
    x = x + 6
    square = 1 / (x * x)
    return 1 / x + square / 2 + square / x * (1 / 6 - square * (1 / 30 - square * (1 / 42 - square / 30))) + below


def expected_logs(weights: np.ndarray) -> np.ndarray:
    """Expected logarithms of the shares that each row of Dirichlet weights stands for."""
    return digamma(weights) - digamma(weights.sum(axis=-1, keepdims=True))


@dataclass
class Topics:
    """``words``: weights of each word (row) in each topic (column); ``mix``: how much of each topic texts have beforehand."""

    words: np.ndarray
    mix: np.ndarray

    def __post_init__(self):
        self.shares = np.exp(expected_logs(self.words.T)).T.copy()

    def top_words(self, n: int) -> list[list[int]]:
        """Numbers of the ``n`` most weighted words of each topic, largest first."""
        return np.argsort(-self.words, axis=0, kind="stable")[:n].T.tolist()

    def mixes(self, words: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Topic weights of texts with ``sizes`` (1 or more) different words each, whose numbers and counts follow one another."""
        found = np.empty((len(sizes), len(self.mix)))
        left, weights, shares = np.arange(len(sizes)), np.ones_like(found), np.take(self.shares, words, axis=0)
        while len(left):
            owner = np.repeat(np.arange(len(left)), sizes)
            starts = np.cumsum(sizes) - sizes
            for _ in range(STEPS):
                before, texts = weights, np.exp(digamma(weights))  # a common factor cancels out
                used = counts / (np.einsum("ij,ij->i", shares, np.take(texts, owner, axis=0)) + 1e-100)
                weights = texts * np.add.reduceat(shares * used[:, None], starts) + self.mix
            moving = np.abs(weights - before).mean(axis=1) > TOLERANCE
            found[left[~moving]] = weights[~moving]
            of_moving = moving[owner]
            left, weights, sizes = left[moving], weights[moving], sizes[moving]
            shares, counts = shares[of_moving], counts[of_moving]
        return found

    def uses(self, words: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """For each word how often each topic used it; then a row of summed logarithms of the texts' topic shares, and one of their number."""
        logs = expected_logs(self.mixes(words, counts, sizes))
        texts = np.exp(logs)[np.repeat(np.arange(len(sizes)), sizes)]
        used = texts * (counts / (np.einsum("ij,ij->i", np.take(self.shares, words, axis=0), texts) + 1e-100))[:, None]
        sums = [np.bincount(words, column, len(self.words)) for column in used.T]
        return np.vstack([np.stack(sums, axis=1) * self.shares, logs.sum(axis=0), np.full(len(self.mix), len(sizes))])

    def moved(self, uses: np.ndarray, rate: float) -> Topics:
        """These topics, moved by ``rate`` towards the ones that the sums of :meth:`uses` speak for."""
        k = len(self.mix)
        words = (1 - rate) * self.words + rate * (uses[:-2] + 1 / k)
        slope = uses[-2] / uses[-1] - expected_logs(self.mix)
        bend = -trigamma(self.mix)
        shift = (slope / bend).sum() / (1 / trigamma(self.mix.sum()) + (1 / bend).sum())
        mix = self.mix - rate * (slope - shift) / bend
        return Topics(words, mix if (mix > 0).all() else self.mix)


def _blocks(vectors: pa.StructArray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, then word numbers, counts and different words of each text, of a column of sparse vectors."""
    for first in range(0, len(vectors), TEXTS_AT_ONCE):
        part = vectors.slice(first, TEXTS_AT_ONCE)
        words, counts = part.field("indices"), part.field("values")
        sizes = np.diff(words.offsets.to_numpy())
        yield slice(first, first + len(part)), words.flatten().to_numpy(), counts.flatten().to_numpy(), sizes


def fit_topics(vectors: DataFrame, n_words: int, k: int, passes: int = 10, seed: int = 11) -> Topics:
    """``k`` topics of the sparse word-count vectors in the only column of ``vectors``, which is read ``passes`` times.

    Texts without a word teach nothing.
    """
    topics = Topics(np.random.default_rng(seed).gamma(100, 1 / 100, (n_words, k)), np.full(k, 1 / k))
    for n in range(1, passes + 1):
        shared = vectors.sparkSession.sparkContext.broadcast(topics)

        def uses(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros((n_words + 2, k))
            for batch in batches:
                for _, words, counts, sizes in _blocks(batch.column(0)):
                    if len(words):
                        total += shared.value.uses(words, counts, sizes[sizes > 0])
            some = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(some), *map(pa.array, total[some].T)], ["word", *map(str, range(k))])

        columns = [str(topic) for topic in range(k)]
        sums = (
            vectors.mapInArrow(uses, ", ".join(["word long", *(f"`{c}` double" for c in columns)]))
            .groupBy("word")
            .agg(*[F.sum(c).alias(c) for c in columns])
            .toArrow()
        )
        if not sums.num_rows:
            break
        total = np.zeros((n_words + 2, k))
        total[sums["word"].to_numpy()] = np.stack([sums[c].to_numpy() for c in columns], axis=1)
        topics = topics.moved(total, (LEARNING_OFFSET + n) ** -LEARNING_DECAY)
        shared.unpersist()
    return topics


def main_topic(topics: Topics, vector: Column) -> Column:
    """``struct<topic, weight>`` of a column of sparse word-count vectors: the largest topic and its share; null without a word."""
    shared = SparkSession.active().sparkContext.broadcast(topics)

    @F.arrow_udf("topic int, weight double")
    def largest(vectors: pa.Array) -> pa.Array:
        topic, weight = np.zeros(len(vectors), np.int32), np.zeros(len(vectors))
        for rows, words, counts, sizes in _blocks(vectors):
            if len(words):
                some = np.flatnonzero(sizes) + rows.start
                mixes = shared.value.mixes(words, counts, sizes[sizes > 0])
                topic[some] = mixes.argmax(axis=1)
                weight[some] = mixes.max(axis=1) / mixes.sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(topic, mask=weight == 0), pa.array(weight, mask=weight == 0)], ["topic", "weight"])

    return largest(vector)
