"""Models that read review texts: sentiment label, polarity score and topics."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    CountVectorizer,
    IndexToString,
    Normalizer,
    RegexTokenizer,
    StopWordsRemover,
    StringIndexer,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.numbers import is_finite, parse_number
from storelens.models import spread
from storelens.models.topics import fit_topics, main_topic
from storelens.schemas import SENTIMENT_LABELS

TEXT = "Translated_Review"
# Far more words than can reach the least share of reviews that vocabularies ask for.
MOST_WORDS = 1 << 20


def held_out(text: Column, percent: int = 15, seed: int = 7) -> Column:
    """True for about ``percent`` % of distinct texts, chosen by hash alone."""
    return F.pmod(F.xxhash64(F.lit(seed), text), F.lit(100)) < percent


def _text_features(min_doc_share: float = 0.01) -> list:
    """Letter-run words, counted over a vocabulary of words found in at least ``min_doc_share`` of texts.

    Counts are L1-normalised so a review's features are word shares. Rare
    words (names, typos, invented words) carry no reusable signal and are
    left out of the vocabulary instead of being fitted as noise.
    """
    words = RegexTokenizer(inputCol=TEXT, outputCol="_words", pattern=r"\p{L}+", gaps=False, toLowercase=True)
    counts = CountVectorizer(inputCol="_words", outputCol="_tf", vocabSize=MOST_WORDS, minDF=min_doc_share)
    shares = Normalizer(inputCol="_tf", outputCol="features", p=1.0)
    return [words, counts, shares]


def _fit_on_vectors(rows: DataFrame, stages: list, estimator: Estimator, label: str) -> PipelineModel:
    """Fits the feature stages, then ``estimator`` on persisted feature vectors; texts are never persisted."""
    features = Pipeline(stages=stages).fit(rows)
    vectors = features.transform(rows).select("features", label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = estimator.fit(vectors)
    finally:
        vectors.unpersist()
    return PipelineModel(stages=[*features.stages, model])


def sentiment_label_model(reviews: DataFrame) -> DataFrame:
    """Fit a multinomial logistic regression on word shares; predict held-out reviews.

    Returns one row per held-out labelled review: text, given label, predicted label.
    """
    labelled = reviews.filter(
        F.col("Sentiment").isin(*SENTIMENT_LABELS) & F.col(TEXT).isNotNull()
    ).select(TEXT, "Sentiment")
    test_mask = held_out(F.col(TEXT))
    train, test = labelled.filter(~test_mask), spread(labelled.filter(test_mask))
    indexer = StringIndexer(inputCol="Sentiment", outputCol="label", stringOrderType="alphabetAsc")
    lr = LogisticRegression(maxIter=100, regParam=0.001, elasticNetParam=0.0, family="multinomial")
    model = _fit_on_vectors(spread(train), [indexer, *_text_features()], lr, "label")
    labels = model.stages[0].labels
    decode = IndexToString(inputCol="prediction", outputCol="Predicted", labels=labels)
    return decode.transform(model.transform(test)).select(TEXT, "Sentiment", "Predicted")


def polarity_regression_model(reviews: DataFrame) -> DataFrame:
    """Fit a ridge regression on word shares; predict held-out polarity in [-1, 1]."""
    value = parse_number("Sentiment_Polarity")
    rows = (
        reviews.filter(F.col(TEXT).isNotNull())
        .select(TEXT, value.alias("Polarity"))
        .filter(is_finite("Polarity") & F.col("Polarity").between(-1.0, 1.0))
    )
    test_mask = held_out(F.col(TEXT))
    train, test = rows.filter(~test_mask), rows.filter(test_mask)
    lr = LinearRegression(labelCol="Polarity", maxIter=100, regParam=0.001, elasticNetParam=0.0)
    model = _fit_on_vectors(spread(train), _text_features(), lr, "Polarity")
    predicted = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("prediction")))
    return model.transform(test).select(TEXT, "Polarity", predicted.alias("Predicted"))


def review_topics(
    reviews: DataFrame, k: int = 8, min_doc_share: float = 0.005, terms: int = 8
) -> DataFrame:
    """Discover ``k`` topics with online LDA over written reviews and give each review its main topic.

    The vocabulary keeps words of three or more letters, not stop words,
    found in at least ``min_doc_share`` of the reviews. The term-count
    vectors are persisted for the iterative fit only (memory, then disk) and
    released right after. Returns App, the review text, Topic (0-based),
    Topic_Weight (its share in the review) and Topic_Terms (the topic's most
    weighted words); the three are null for a review without any known word.
    """
    written = spread(reviews.filter(F.col(TEXT).isNotNull() & (F.col(TEXT) != "nan")).select("App", TEXT))
    words = RegexTokenizer(inputCol=TEXT, outputCol="_words", pattern=r"\p{L}{3,}", gaps=False)
    stop = StopWordsRemover(inputCol="_words", outputCol="_terms")
    counts = CountVectorizer(inputCol="_terms", outputCol="features", vocabSize=MOST_WORDS, minDF=min_doc_share)
    featurize = Pipeline(stages=[words, stop, counts]).fit(written)
    vocabulary = featurize.stages[2].vocabulary
    corpus = featurize.transform(written).select("features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        topics = fit_topics(corpus, len(vocabulary), k, passes=10, seed=11)
    finally:
        corpus.unpersist()
    topic_terms = reviews.sparkSession.createDataFrame(
        [(n, [vocabulary[i] for i in top]) for n, top in enumerate(topics.top_words(terms))],
        "Topic int, Topic_Terms array<string>",
    )
    assigned = featurize.transform(written).select("App", TEXT, main_topic(topics, F.col("features")).alias("_main"))
    return (
        assigned.select("App", TEXT, F.col("_main.topic").alias("Topic"), F.col("_main.weight").alias("Topic_Weight"))
        .join(F.broadcast(topic_terms), "Topic", "left")
        .select("App", TEXT, "Topic", "Topic_Weight", "Topic_Terms")
    )
