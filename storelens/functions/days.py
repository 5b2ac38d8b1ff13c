"""Calendar days and weeks in UTC, whatever the session's time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_A_DAY = 86_400_000_000


def utc_day(time: Column | str) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / MICROS_A_DAY).cast("int"))


def utc_week(time: Column | str) -> Column:
    """The Monday that starts the UTC calendar week of a timestamp."""
    return F.date_trunc("week", utc_day(time)).cast("date")
