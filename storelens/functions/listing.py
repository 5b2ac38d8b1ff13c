"""Parsers for the catalogue's text-encoded listing fields.

Each function maps one raw text column to one typed column with native Spark
expressions. The rules reproduce how the catalogue cleaning has always typed
these fields, quirks included (sizes are not scaled to a common unit, a
lower-case ``k`` size counts as 0, a free app has no price).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storelens.functions.numbers import _col, parse_number

# The twelve English month names, as written in the catalogue's update dates.
MONTHS = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# 'Month d, yyyy' with a capitalised full month name; the parser itself
# ignores case, so the shape is checked first.
LISTING_DATE_SHAPE = r"^(" + "|".join(MONTHS) + r") [0-9]{1,2}, [0-9]{4}\z"
LISTING_DATE_FORMAT = "MMMM d, yyyy"

# The size suffixes that are stripped before reading the number.
SIZE_SUFFIXES = ("M", "G", "K")

# Fixed dollar-to-euro rate of the catalogue export, and the rounding scale.
USD_TO_EUR = 0.9
PRICE_SCALE = 2

# Leading version number of an Android requirement such as '4.0.3 and up'.
ANDROID_VERSION = r"^([0-9][0-9.]*)"

# Install tiers such as '10,000+'.
INSTALL_TIER = r"^([0-9]+(,[0-9]+)*)\+\z"


def size_value(c: Column | str) -> Column:
    """Size text to an unscaled double.

    Text ending in upper-case M, G or K loses every such letter and is read
    by the number rule (``19M`` 19.0, ``1.2G`` 1.2, ``512K`` 512.0, ``xM``
    NULL). Any other text is 0.0 (``201k``, ``19.5 MB``, ``Varies with device``).
    """
    c = _col(c)
    stripped = F.when(c.endswith(SIZE_SUFFIXES[0]), F.regexp_replace(c, SIZE_SUFFIXES[0], ""))
    for suffix in SIZE_SUFFIXES[1:]:
        stripped = stripped.when(c.endswith(suffix), F.regexp_replace(c, suffix, ""))
    return parse_number(stripped.otherwise(F.lit("0")))


def euro_price(
    c: Column | str, rate: float = USD_TO_EUR, scale: int = PRICE_SCALE
) -> Column:
    """Dollar price text to euros, rounded half-up on the double product.

    Only text containing ``$`` is priced: its first character is dropped and
    the rest read by the number rule (``$4.99`` 4.49, ``$0`` 0.0). Text
    without ``$`` (``0``, ``4.99``) is NULL, so free apps have no price.
    """
    c = _col(c)
    dollars = parse_number(F.when(c.contains("$"), c.substr(F.lit(2), F.length(c))))
    return F.round(dollars * F.lit(rate), scale)


def listing_date(c: Column | str) -> Column:
    """'January 7, 2018' to midnight of that day in the session time zone.

    Abbreviated or lower-case months, other layouts, trailing text and
    impossible days (February 30) give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(LISTING_DATE_SHAPE), F.try_to_timestamp(c, F.lit(LISTING_DATE_FORMAT)))


def split_list(c: Column | str, sep: str = ";") -> Column:
    """Split at every separator; no trimming, empty items kept (``a;b;`` -> [a, b, ''])."""
    import re

    return F.split(_col(c), re.escape(sep), -1)


def android_min_version(c: Column | str) -> Column:
    """Leading run of digits and dots of a requirement text, NULL if it starts otherwise."""
    c = _col(c)
    return F.when(c.rlike(ANDROID_VERSION), F.regexp_extract(c, ANDROID_VERSION, 1))


def install_floor(c: Column | str) -> Column:
    """'10,000+' to 10000 as a long; any other text gives NULL."""
    c = _col(c)
    return F.when(
        c.rlike(INSTALL_TIER),
        F.regexp_replace(F.regexp_extract(c, INSTALL_TIER, 1), ",", "").try_cast("bigint"),
    )
