"""Language identification with a small convolutional network over bytes.

A text is cut into windows of ``WINDOW`` bytes. For each window, filters of
several widths slide over the bytes, max pooling keeps each filter's strongest
answer, and a softmax layer turns these into language probabilities. A text's
prediction is the mean over all its windows.

The network is trained in numpy on the driver, on a bounded sample of labelled
texts (``DOCS_PER_LANGUAGE`` documents a language, ``WINDOWS_PER_DOC`` windows
each), and then applied by Spark to every text. A filter sees bytes as
one-hot vectors, so its answer is a sum of table entries; prediction looks up
two neighbouring bytes at a time.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

WINDOW = 256
WIDTHS = (2, 4, 6)  # even, since prediction looks up pairs of bytes
FILTERS = 12  # of each width
DOCS_PER_LANGUAGE = 500
WINDOWS_PER_DOC = 3
UNDETERMINED = "und"
ROWS_AT_ONCE = 64  # windows scored together; their answers fit the processor's cache

_LETTER = regex.compile(r"\p{L}")


def windows_of(text: bytes) -> bytes:
    """The text followed by zero bytes up to a whole number of windows."""
    return text + bytes(-len(text) % WINDOW)


class ByteConvNet:
    """Multi-width byte filters, max pooling and a softmax layer."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        for table in self.filters:
            table[:, 0] = 0  # the zero bytes after a text say nothing
        self.weights = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 8, batch: int = 128, rate: float = 0.01, seed: int = 7) -> None:
        """Trains on byte windows (n, WINDOW) and language numbers (n) with Adam."""
        rng = np.random.default_rng(seed)
        values = [*self.filters, self.weights, self.bias]
        first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for start in range(0, len(order), batch):
                x, y = windows[order[start : start + batch]].astype(np.int64), labels[order[start : start + batch]]
                pooled, peaks = [], []
                for w, table in zip(WIDTHS, self.filters):
                    answers = sum(table[k][x[:, k : WINDOW - w + 1 + k]] for k in range(w))
                    peak = answers.argmax(axis=1)
                    peaks.append(peak)
                    pooled.append(np.take_along_axis(answers, peak[:, None], axis=1)[:, 0])
                hidden = np.concatenate(pooled, axis=1)
                error = _softmax(hidden @ self.weights + self.bias)
                error[np.arange(len(y)), y] -= 1
                error /= len(y)
                back = (error @ self.weights.T).astype(np.float32)
                slopes = []
                for n, (w, table, peak) in enumerate(zip(WIDTHS, self.filters, peaks)):
                    slope = np.zeros_like(table)
                    part = back[:, n * FILTERS : (n + 1) * FILTERS].ravel()
                    for k in range(w):
                        byte = np.take_along_axis(x, peak + k, axis=1)
                        cell = (byte * FILTERS + np.arange(FILTERS)).ravel()
                        slope[k] = np.bincount(cell, part, 256 * FILTERS).reshape(256, FILTERS)
                    slope[:, 0] = 0
                    slopes.append(slope)
                slopes += [hidden.T @ error, error.sum(axis=0)]
                step += 1
                for v, m, s, g in zip(values, first, second, slopes):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)

    def _pair_tables(self) -> list[np.ndarray]:
        """Answers to two neighbouring bytes, for every pair: one table for each even offset into the filters."""
        return [
            np.concatenate([(t[k][:, None] + t[k + 1][None]).reshape(65536, FILTERS) for t in self.filters if len(t) > k], axis=1)
            for k in range(0, max(WIDTHS), 2)
        ]

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities (n, languages) of byte windows (n, WINDOW)."""
        tables = getattr(self, "_tables", None)
        if tables is None:
            tables = self._tables = self._pair_tables()
        hidden = np.empty((len(windows), len(self.weights)), np.float32)
        for start in range(0, len(windows), ROWS_AT_ONCE):
            x = windows[start : start + ROWS_AT_ONCE].astype(np.int64)
            pairs = x[:, :-1] << 8 | x[:, 1:]
            answers = np.take(tables[0], pairs, axis=0)
            for n, table in enumerate(tables[1:], 1):
                answers[:, : -2 * n, n * FILTERS :] += np.take(table, pairs[:, 2 * n :], axis=0)
            for n, w in enumerate(WIDTHS):
                part = slice(n * FILTERS, (n + 1) * FILTERS)
                answers[:, : WINDOW - w + 1, part].max(axis=1, out=hidden[start : start + len(x), part])
        return _softmax(hidden @ self.weights + self.bias)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_tables"}


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train_language_model(
    docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", docs_per_language: int = DOCS_PER_LANGUAGE
) -> ByteConvNet | None:
    """A network trained on the labelled rows of ``docs``, or None if there are none.

    Rows without a label or a letter teach nothing. Each language adds the
    ``docs_per_language`` documents whose keys have the smallest hashes; from
    each, ``WINDOWS_PER_DOC`` evenly spread windows reach the driver.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).filter("lang IS NOT NULL")
    # Only documents with small hashes are ranked, about four times as many as are chosen.
    place = F.pmod(F.xxhash64("key"), F.lit(2**32)) / 2**32
    counts = rows.groupBy("lang").agg(F.greatest(F.approx_count_distinct("key"), F.lit(1)).alias("count"))
    order = Window.partitionBy("lang").orderBy("place", "key")
    chosen = (
        rows.select("key", "lang", place.alias("place"))
        .join(F.broadcast(counts), "lang")  # one row a language, as many as the model has outputs
        .filter(F.col("place") <= 4.0 * docs_per_language / F.col("count"))
        .select("key", F.row_number().over(order).alias("row"))
        .filter(F.col("row") <= docs_per_language)
        .select(F.col("key").alias("chosen"))
        .distinct()
    )
    body = F.encode("text", "UTF-8")
    last = F.greatest(F.octet_length("text") - WINDOW, F.lit(0))
    cuts = F.array(*[F.substring(body, (last * k / (WINDOWS_PER_DOC - 1)).cast("int") + 1, F.lit(WINDOW)) for k in range(WINDOWS_PER_DOC)])
    sample = (
        rows.join(F.broadcast(chosen), F.col("key").eqNullSafe(F.col("chosen")), "left_semi")
        .filter(F.col("text").rlike(r"\p{L}"))
        .select("lang", F.explode(F.array_distinct(cuts)).alias("window"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("window", "ascending")])
    )
    if not sample.num_rows:
        return None
    names = sample["lang"].to_pylist()
    languages = sorted(set(names))
    number = {name: n for n, name in enumerate(languages)}
    windows = np.frombuffer(b"".join(map(windows_of, sample["window"].to_pylist())), np.uint8).reshape(-1, WINDOW)
    short = windows.copy()  # short texts occur too: a shortened copy of each window
    short[np.arange(WINDOW) >= np.random.default_rng(7).integers(12, WINDOW, len(short))[:, None]] = 0
    labels = np.array([number[name] for name in names])
    model = ByteConvNet(languages)
    model.fit(np.concatenate([windows, short]), np.concatenate([labels, labels]))
    return model


def language_of(model, text: Column) -> Column:
    """``struct<lang_pred, score>`` of a text column. ``model`` is a broadcast network, or of None."""
    result = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    @F.arrow_udf(result)
    def predict(texts: pa.Array) -> pa.Array:
        net, names, scores = model.value, [], []
        for value in texts:
            body = value.as_py()
            if net is None or not body or not _LETTER.search(body):
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            body = body.encode("utf-8")
            windows = np.frombuffer(windows_of(body), np.uint8).reshape(-1, WINDOW)
            share = np.full(len(windows), WINDOW / len(body))
            share[-1] = 1 - share[:-1].sum()
            mean = share @ net.predict(windows)
            names.append(net.languages[int(mean.argmax())])
            scores.append(min(1.0, float(mean.max())))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return predict(text)


def identify_language(docs: DataFrame, model: ByteConvNet | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (the mean probability, 0 to 1) of every whole text.

    Texts that are null or hold no letter are ``und`` with score 0, as is every
    text if ``model`` is None. Columns already called so are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return (
        docs.withColumn("_language", language_of(shared, F.col(text)))
        .withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")})
        .drop("_language")
    )
