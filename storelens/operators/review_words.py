"""What the words of reviews tell: complaints per genre, and the reviews that speak for the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.catalog import clean_apps
from storelens.operators.joins import split_by_weight
from storelens.operators.review_stats import NON_LETTERS, PLACEHOLDER
from storelens.schemas import SENTIMENT_LABELS


def distinct_words(text: Column | str) -> Column:
    """The words of a text, lower-cased, each once; a word is a maximal run of letters."""
    return F.array_remove(F.array_distinct(F.transform(F.split(text, NON_LETTERS), F.lower)), "")


def genre_complaint_words(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per genre and word of a negative review: reviews with the word, and how much it goes with complaints.

    ``Lift`` divides the share of negative reviews among those with the word by their share in the whole
    genre. A review counts once for a word, and once for each genre in which its app is
    listed. Reviews are counted per app and word before they meet the genres, so a much
    reviewed app is joined as one row a word.
    """
    labelled = reviews.filter(F.col("Translated_Review").isNotNull() & F.col("Sentiment").isin(*SENTIMENT_LABELS))
    negative = (F.col("Sentiment") == "Negative").cast("long")
    counts = [F.count(F.lit(1)).alias("_all"), F.sum("_negative").alias("_negative")]
    sums = [F.sum("_all").alias("_all"), F.sum("_negative").alias("_negative")]
    genres = clean_apps(catalog).select("App", F.explode("Genres").alias("Genre")).distinct()
    words = labelled.select("App", negative.alias("_negative"), F.explode(distinct_words("Translated_Review")).alias("Word"))
    per_word = words.groupBy("App", "Word").agg(*counts).join(genres, "App").groupBy("Genre", "Word").agg(*sums)
    per_genre = labelled.select("App", negative.alias("_negative")).groupBy("App").agg(*counts).join(genres, "App").groupBy("Genre").agg(*sums)
    share = per_genre.select("Genre", (F.col("_negative") / F.col("_all")).alias("_share"))
    return per_word.filter("_negative > 0").join(share, "Genre").select(
        "Genre",
        "Word",
        F.col("_negative").alias("Negative_Reviews"),
        F.col("_all").alias("Reviews"),
        (F.col("_negative") / F.col("_all") / F.col("_share")).alias("Lift"),
    )


def _most_typical(reviews: DataFrame) -> DataFrame:
    """The most typical text of each ``_group`` of reviews, with its typicality and the group's size.

    The text and its names travel with one of its words only. The squared counts of a group's words add up to
    the counts of all words of all its reviews, so they need no table of their own.
    """
    texts = reviews.groupBy("_group", "App", "Sentiment", "Translated_Review").agg(F.count(F.lit(1)).alias("_copies"))
    words = (
        texts.withColumn("_words", distinct_words("Translated_Review"))
        .select("*", F.size("_words").alias("_size"), F.posexplode_outer(F.transform("_words", lambda w: F.xxhash64(w))).alias("_at", "_word"))
        .select(
            "_group",
            F.xxhash64("Translated_Review").alias("_text"),
            "_copies",
            "_size",
            "_word",
            F.when(F.coalesce("_at", F.lit(0)) == 0, F.struct("App", "Sentiment", "Translated_Review")).alias("_row"),
        )
    )
    count = F.when(F.col("_word").isNotNull(), F.sum("_copies").over(Window.partitionBy("_group", "_word"))).otherwise(0)
    scores = (
        words.withColumn("_count", count)
        .groupBy("_group", "_text")
        .agg(F.sum("_count").alias("_sum"), F.max("_copies").alias("_copies"), F.max("_size").alias("_size"), F.max("_row").alias("_row"))
    )
    less = -F.col("_sum") / F.sqrt("_size")
    best = scores.groupBy("_group").agg(
        F.min(F.when(F.col("_size") > 0, F.struct(less.alias("less"), "_row.Translated_Review", "_row.App", "_row.Sentiment"))).alias("_best"),
        F.sqrt(F.sum(F.col("_copies") * F.col("_sum"))).alias("_length"),
        F.sum("_copies").alias("Reviews"),
    )
    return best.filter("_best IS NOT NULL").select(
        "_best.App", "_best.Sentiment", "_best.Translated_Review", (-F.col("_best.less") / F.col("_length")).alias("Typicality"), "Reviews"
    )


def typical_reviews(reviews: DataFrame) -> DataFrame:
    """Per App and label, the praise or complaint whose words are most common among all of its kind.

    A word's count is the number of the group's reviews with it. ``Typicality`` is the cosine between a
    review's words and these counts. Of equally typical texts the first in code-point order is taken. Equal texts
    are counted, then handled once. The reviews of an app are shuffled once, as texts, and their words counted
    where they lie; only the words of the most reviewed apps are shuffled.
    """
    rows = (
        reviews.filter(F.col("Translated_Review").isNotNull() & (F.col("Translated_Review") != PLACEHOLDER))
        .filter(F.col("App").isNotNull() & F.col("Sentiment").isin("Positive", "Negative"))
        .select(F.xxhash64("App", "Sentiment").alias("_group"), "App", "Sentiment", "Translated_Review")
    )
    ordinary, hot = split_by_weight(rows, "_group")
    return _most_typical(ordinary).unionByName(_most_typical(hot))
