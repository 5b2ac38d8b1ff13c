"""Raw and typed schemas of the catalogue and review tables."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw catalogue columns, in file order.
CATALOG_COLUMNS = (
    "App", "Category", "Rating", "Reviews", "Size", "Installs", "Type", "Price",
    "ContentRating", "Genres", "LastUpdated", "CurrentVer", "AndroidVer",
)

# Raw review columns, in file order.
REVIEW_COLUMNS = (
    "App", "Translated_Review", "Sentiment", "Sentiment_Polarity", "Sentiment_Subjectivity",
)

REVIEW_NUMBER_COLUMNS = ("Sentiment_Polarity", "Sentiment_Subjectivity")
REVIEW_VALUE_COLUMNS = REVIEW_COLUMNS[1:]

# The three sentiment labels a review can carry.
SENTIMENT_LABELS = ("Positive", "Negative", "Neutral")


def all_strings(columns) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


CATALOG_SCHEMA = all_strings(CATALOG_COLUMNS)
REVIEW_TEXT_SCHEMA = all_strings(REVIEW_COLUMNS)

# Typed review schema: the two sentiment numbers are doubles.
REVIEW_SCHEMA = StructType(
    [
        StructField("App", StringType(), True),
        StructField("Translated_Review", StringType(), True),
        StructField("Sentiment", StringType(), True),
        StructField("Sentiment_Polarity", DoubleType(), True),
        StructField("Sentiment_Subjectivity", DoubleType(), True),
    ]
)

# The cleaned, typed catalogue.
CLEAN_CATALOG_SCHEMA = StructType(
    [
        StructField("App", StringType(), True),
        StructField("Category", ArrayType(StringType(), True), True),
        StructField("Rating", DoubleType(), True),
        StructField("Reviews", LongType(), True),
        StructField("Size", DoubleType(), True),
        StructField("Installs", StringType(), True),
        StructField("Type", StringType(), True),
        StructField("Price", DoubleType(), True),
        StructField("Content_Rating", StringType(), True),
        StructField("Genres", ArrayType(StringType(), True), True),
        StructField("Last_Updated", TimestampType(), True),
        StructField("Current_Version", StringType(), True),
        StructField("Minimum_Android_Version", StringType(), True),
    ]
)

FEED_SCHEMA = StructType(
    [StructField("feed_id", LongType(), False)]
    + [StructField(c, StringType(), True) for c in REVIEW_COLUMNS]
    + [
        StructField("posted_at", TimestampType(), True),
        StructField("received_at", TimestampType(), True),
    ]
)
