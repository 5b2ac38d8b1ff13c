"""Lenient number parsing for text columns.

The number rule used throughout the library: the text, trimmed of blanks, is
read as a decimal or scientific literal; exactly ``NaN`` gives NaN and
``Infinity`` / ``+Infinity`` / ``-Infinity`` give infinities. Any other text
(``nan``, ``inf``, ``n/a``, ``0,25``, an empty string) is unreadable and gives
NULL. A plain ``try_cast`` is not enough: Spark reads ``nan`` and ``inf`` as
NaN and infinity, which would poison every mean they take part in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal or scientific literal, or one of the spelled-out IEEE specials that
# the catalogue exporter writes, with optional surrounding blanks. Patterns
# end in \z, not $: in Java regular expressions $ also matches before a final
# line terminator, which would accept "3\n".
READABLE_NUMBER = (
    r"^\s*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|[+-]?Infinity|NaN)\s*\z"
)

# Optional sign and digits, optionally followed by a dot and more digits; the
# first group is the integer part.
INTEGER_WITH_FRACTION = r"^([+-]?[0-9]+)([.][0-9]*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_readable_number(c: Column | str) -> Column:
    """True when the text follows the number rule, NULL when the text is NULL."""
    return _col(c).rlike(READABLE_NUMBER)


def parse_number(c: Column | str) -> Column:
    """Text to double by the number rule; unreadable text and NULL give NULL."""
    c = _col(c)
    return F.when(c.rlike(READABLE_NUMBER), c.try_cast("double"))


def integer_part(c: Column | str) -> Column:
    """Text like ``159``, ``-3`` or ``3.7`` to its integer part as a long.

    Anything else (``3.0M``, ``1,234``, blanks, overflow) gives NULL; the row
    itself is never dropped.
    """
    c = _col(c)
    return F.when(
        c.rlike(INTEGER_WITH_FRACTION),
        F.regexp_extract(c, INTEGER_WITH_FRACTION, 1).try_cast("bigint"),
    )


def is_finite(c: Column | str) -> Column:
    """True for a double that is neither NULL, NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
