"""Profiles of the raw review table: volume and labels per app, copies, orphans, lengths, words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.ranking import top_k_per_group
from storelens.schemas import REVIEW_COLUMNS, SENTIMENT_LABELS

# Placeholder text the review export writes into every value field of an empty review.
PLACEHOLDER = "nan"

# A word is a maximal run of Unicode letters.
NON_LETTERS = r"[^\p{L}]+"


def app_review_counts(reviews: DataFrame) -> DataFrame:
    """Review rows per App and their share of all rows (the per-app skew profile)."""
    per_app = reviews.groupBy("App").agg(F.count(F.lit(1)).alias("Review_Rows"))
    # The total comes from the per-app table, so its plan reuses the same shuffle.
    total = per_app.agg(F.sum("Review_Rows")).scalar()
    return per_app.select("App", "Review_Rows", (F.col("Review_Rows") / total).alias("Share"))


def review_label_counts(reviews: DataFrame) -> DataFrame:
    """Per App: rows per exact sentiment label, placeholders, missing labels and the rest."""
    s = F.col("Sentiment")
    label_counts = [F.count(F.when(s == lab, 1)).alias(lab) for lab in SENTIMENT_LABELS]
    return reviews.groupBy("App").agg(
        *label_counts,
        F.count(F.when(s == PLACEHOLDER, 1)).alias("Placeholder"),
        F.count(F.when(s.isNull(), 1)).alias("Missing"),
        F.count(F.when(~s.isin(*SENTIMENT_LABELS, PLACEHOLDER), 1)).alias("Other"),
    )


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct review rows occurring at least twice (NULLs equal), with their copy count."""
    return (
        reviews.groupBy(*REVIEW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("Copies"))
        .filter(F.col("Copies") >= 2)
    )


def orphan_reviews(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reviewed App texts with no exactly equal catalogue App, with their review rows."""
    per_app = reviews.groupBy("App").agg(F.count(F.lit(1)).alias("Review_Rows"))
    listed = catalog.select("App").distinct()
    return per_app.join(listed, "App", "left_anti")


def unreviewed_apps(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """Catalogue App texts that no review row names exactly, with their listing count."""
    per_app = catalog.groupBy("App").agg(F.count(F.lit(1)).alias("Listings"))
    reviewed = reviews.select("App").distinct()
    return per_app.join(reviewed, "App", "left_anti")


def app_review_length_stats(reviews: DataFrame) -> DataFrame:
    """Per App over written reviews: count, mean and longest length in code points."""
    text = F.col("Translated_Review")
    written = reviews.filter(text.isNotNull() & (text != PLACEHOLDER))
    n = F.char_length(text)
    return written.groupBy("App").agg(
        F.count(F.lit(1)).alias("Reviews"),
        F.avg(n).alias("Average_Length"),
        F.max(n).alias("Max_Length"),
    )


def review_words(reviews: DataFrame) -> DataFrame:
    """One (Sentiment, Word) row per word occurrence in labelled review texts."""
    labelled = reviews.filter(
        F.col("Sentiment").isin(*SENTIMENT_LABELS) & F.col("Translated_Review").isNotNull()
    )
    words = labelled.select(
        "Sentiment", F.explode(F.split("Translated_Review", NON_LETTERS)).alias("Word")
    )
    return words.filter(F.col("Word") != "").select("Sentiment", F.lower("Word").alias("Word"))


def review_word_frequencies(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words per sentiment label, ties by word."""
    counts = review_words(reviews).groupBy("Sentiment", "Word").agg(
        F.count(F.lit(1)).alias("Occurrences")
    )
    order = [F.col("Occurrences").desc(), F.col("Word").asc()]
    ranked = top_k_per_group(counts, ["Sentiment"], order, k)
    return ranked.select("Sentiment", "Rank", "Word", "Occurrences")
