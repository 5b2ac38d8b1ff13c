"""Row-level validation of the raw tables: quarantine classification and a parse report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.listing import euro_price, listing_date, size_value
from storelens.functions.numbers import integer_part, is_readable_number, parse_number
from storelens.schemas import CATALOG_COLUMNS, REVIEW_COLUMNS, REVIEW_NUMBER_COLUMNS, REVIEW_VALUE_COLUMNS

PLACEHOLDER = "nan"

# A plain decimal literal (no exponent), blanks allowed around it.
DECIMAL_LITERAL = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\s*\z"
# A price as the store writes it: '$' followed by a decimal literal.
DOLLAR_PRICE = r"^\$([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
ALL_DIGITS = r"^[0-9]+\z"


def review_status():
    """'empty', 'placeholder', 'bad_number' or 'valid': the first rule a review row meets."""
    values = [F.col(c) for c in REVIEW_VALUE_COLUMNS]
    all_null = values[0].isNull()
    all_placeholder = values[0] == PLACEHOLDER
    for v in values[1:]:
        all_null = all_null & v.isNull()
        all_placeholder = all_placeholder & (v == PLACEHOLDER)
    bad = None
    for c in REVIEW_NUMBER_COLUMNS:
        b = F.col(c).isNotNull() & ~is_readable_number(c)
        bad = b if bad is None else bad | b
    return (
        F.when(all_null, "empty")
        .when(F.coalesce(all_placeholder, F.lit(False)), "placeholder")
        .when(bad, "bad_number")
        .otherwise("valid")
    )


def review_quarantine(reviews: DataFrame) -> DataFrame:
    """Every raw review row with its Status; 'valid' rows are the accepted ones."""
    return reviews.select(*REVIEW_COLUMNS, review_status().alias("Status"))


def catalog_reason():
    """The first cleaning rule a raw catalogue row breaks, or 'ok'."""
    any_null = None
    for c in CATALOG_COLUMNS:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    rating = F.col("Rating")
    rating_value = parse_number(rating)
    rating_ok = (rating == "NaN") | (
        rating.rlike(DECIMAL_LITERAL) & (rating_value >= 1) & (rating_value <= 5)
    )
    reviews_ok = F.col("Reviews").rlike(ALL_DIGITS)
    date_ok = listing_date("LastUpdated").isNotNull()
    price = F.col("Price")
    price_ok = (price == "0") | price.rlike(DOLLAR_PRICE)
    return (
        F.when(any_null, "incomplete")
        .when(~rating_ok, "rating")
        .when(~reviews_ok, "reviews")
        .when(~date_ok, "date")
        .when(~price_ok, "price")
        .otherwise("ok")
    )


def catalog_quarantine(catalog: DataFrame) -> DataFrame:
    """Every raw catalogue row with its Reason; 'ok' rows are the accepted ones."""
    return catalog.select(*CATALOG_COLUMNS, catalog_reason().alias("Reason"))


def catalog_validation_report(catalog: DataFrame) -> DataFrame:
    """Per typed column: NULL values and non-NULL values that the cleaning fails to parse.

    One aggregation pass computes all ten counts; ``stack`` turns the single
    result row into one row per column.
    """
    checks = {
        "Rating": parse_number("Rating").isNull(),
        "Reviews": integer_part("Reviews").isNull(),
        "Size": size_value("Size").isNull(),
        "Price": F.col("Price").contains("$") & euro_price("Price").isNull(),
        "LastUpdated": listing_date("LastUpdated").isNull(),
    }
    aggs = []
    for name, unparsable in checks.items():
        c = F.col(name)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"{name}_null"))
        aggs.append(F.count(F.when(c.isNotNull() & unparsable, 1)).alias(f"{name}_bad"))
    counts = catalog.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}_null`, `{n}_bad`" for n in checks)
    return counts.selectExpr(
        f"stack({len(checks)}, {stack}) AS (Column, Null_Values, Unparsable_Values)"
    )
