"""Cleaning and typing of the raw catalogue.

``clean_apps`` is the shared front end of most catalogue jobs: it drops rows
with a missing field *before* any parsing (so a rating that fails to parse
stays as NULL and a literal ``NaN`` rating stays as NaN) and then types every
field in a single projection. It is a narrow, shuffle-free transform: at any
scale it runs as one pipelined scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.listing import (
    PRICE_SCALE,
    USD_TO_EUR,
    euro_price,
    listing_date,
    size_value,
    split_list,
)
from storelens.functions.numbers import integer_part, parse_number
from storelens.schemas import CATALOG_COLUMNS

# Raw catalogue names that the cleaned catalogue renames.
CLEAN_RENAMES = {
    "ContentRating": "Content_Rating",
    "LastUpdated": "Last_Updated",
    "CurrentVer": "Current_Version",
    "AndroidVer": "Minimum_Android_Version",
}


def complete_listings(catalog: DataFrame) -> DataFrame:
    """Rows with no NULL in any of the 13 catalogue columns; text ``NaN`` is not NULL."""
    return catalog.select(*CATALOG_COLUMNS).na.drop(how="any")


def filter_at_least(df: DataFrame, column: str, minimum: float) -> DataFrame:
    """Rows whose ``column`` is at least ``minimum`` and not NaN."""
    c = F.col(column)
    return df.filter((c >= F.lit(minimum)) & ~F.isnan(c))


def typed_listing_columns(
    rate: float = USD_TO_EUR, scale: int = PRICE_SCALE
) -> list[Column]:
    """The cleaned catalogue's 13 typed columns over the raw column names."""
    return [
        F.col("App"),
        split_list("Category").alias("Category"),
        parse_number("Rating").alias("Rating"),
        integer_part("Reviews").alias("Reviews"),
        size_value("Size").alias("Size"),
        F.col("Installs"),
        F.col("Type"),
        euro_price("Price", rate, scale).alias("Price"),
        F.col("ContentRating").alias(CLEAN_RENAMES["ContentRating"]),
        split_list("Genres").alias("Genres"),
        listing_date("LastUpdated").alias(CLEAN_RENAMES["LastUpdated"]),
        F.col("CurrentVer").alias(CLEAN_RENAMES["CurrentVer"]),
        F.col("AndroidVer").alias(CLEAN_RENAMES["AndroidVer"]),
    ]


def clean_apps(catalog: DataFrame, rate: float = USD_TO_EUR) -> DataFrame:
    """Typed catalogue: one row per complete listing, repeats kept.

    Category and Genres become lists, Rating a double (NaN kept), Reviews the
    integer part, Size an unscaled double, Price euros (NULL when free) and
    LastUpdated a timestamp; four columns are renamed.
    """
    return complete_listings(catalog).select(*typed_listing_columns(rate))


def best_apps(catalog: DataFrame, min_rating: float = 4.0) -> DataFrame:
    """Complete rows rated at least ``min_rating``, best first.

    Rating is typed first, so NaN and unreadable ratings are removed; all
    other columns keep their raw names and text. Equal ratings keep their
    input order: a per-row sequence number is the second sort key, which also
    lets the range partitioner of the global sort split a very common rating
    (or many identical rows) across tasks instead of sending it to one. The
    rows come straight from the file scan, so the numbering is the same when
    a task is re-run.
    """
    typed = catalog.select(
        *[parse_number(c).alias(c) if c == "Rating" else F.col(c) for c in CATALOG_COLUMNS]
    )
    kept = filter_at_least(typed, "Rating", min_rating).na.drop(how="any")
    ranked = kept.withColumn("_seq", F.monotonically_increasing_id())
    return ranked.orderBy(F.col("Rating").desc(), F.col("_seq")).drop("_seq")


def listing_size_values(catalog: DataFrame) -> DataFrame:
    """App, raw Size and its unscaled numeric value, for every row with a Size."""
    return catalog.filter(F.col("Size").isNotNull()).select(
        "App", "Size", size_value("Size").alias("Size_Value")
    )


def listing_update_dates(catalog: DataFrame) -> DataFrame:
    """App, raw LastUpdated and its parsed timestamp, for every row with a date text."""
    return catalog.filter(F.col("LastUpdated").isNotNull()).select(
        "App", "LastUpdated", listing_date("LastUpdated").alias("Last_Updated")
    )


def listing_prices_eur(catalog: DataFrame, rate: float = USD_TO_EUR) -> DataFrame:
    """App, raw Price and its euro value, for every row with a price text."""
    return catalog.filter(F.col("Price").isNotNull()).select(
        "App", "Price", euro_price("Price", rate).alias("Price_EUR")
    )


def listing_numeric_fields(catalog: DataFrame) -> DataFrame:
    """Lenient typing of Rating and Reviews; bad text becomes NULL, rows stay."""
    return catalog.select(
        "App",
        parse_number("Rating").alias("Rating_Value"),
        integer_part("Reviews").alias("Reviews_Value"),
    )


def listing_multivalue_fields(catalog: DataFrame) -> DataFrame:
    """Category and Genres text split into lists at every ';'."""
    return catalog.select(
        "App",
        split_list("Category").alias("Category_List"),
        split_list("Genres").alias("Genres_List"),
    )
