"""Days on which an app's star ratings turn: the cheapest division of its history into periods.

A division costs the squared differences between the ratings and the mean of their
period, plus a fixed price for each further period. Ratings are first summed up per
app and day, so even a much rated app is a few hundred rows. The best division of the first
days is extended day by day. A start that is already dearer than the best division by more than
its price can never win again and is dropped, which keeps long histories cheap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.days import utc_day

PERIOD_PRICE = 15.0


def cheapest_periods(ratings: np.ndarray, stars: np.ndarray, squares: np.ndarray, price: float) -> list[int]:
    """Where the periods of the cheapest division start, from the ratings, sum and sum of squares of each day."""
    n, s, q = (np.concatenate([[0.0], np.cumsum(x, dtype=np.float64)]) for x in (ratings, stars, squares))
    best = np.zeros(len(n))
    best[0] = -price
    came_from = np.zeros(len(n), np.int64)
    starts = np.zeros(0, np.int64)
    for end in range(1, len(n)):
        starts = np.append(starts, end - 1)
        costs = best[starts] + q[end] - q[starts] - (s[end] - s[starts]) ** 2 / (n[end] - n[starts])
        least = int(np.argmin(costs))
        best[end], came_from[end] = costs[least] + price, starts[least]
        starts = starts[costs <= best[end] + 1e-6]
    found, end = [], len(n) - 1
    while end > 0:
        end = int(came_from[end])
        found.append(end)
    return found[::-1]


def rating_turning_points(ratings: DataFrame, price: float = PERIOD_PRICE) -> DataFrame:
    """Per app and period of even ratings: first and last day, number of ratings and mean stars.

    Only 1 to 5 stars count. Days are UTC dates, and a day is never divided.
    """
    stars = F.col("Stars").cast("long")
    daily = ratings.filter("Stars BETWEEN 1 AND 5").groupBy("App", utc_day("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(stars).alias("stars"), F.sum(stars * stars).alias("squares")
    )

    def divide(days: pa.Table) -> pa.Table:
        days = days.sort_by("day")
        n, stars, squares = (days[c].to_numpy() for c in ("n", "stars", "squares"))
        starts = np.array(cheapest_periods(n, stars, squares, price))
        ends = np.append(starts[1:], len(n)) - 1
        count = np.add.reduceat(n, starts)
        return pa.table({
            "App": days["App"].take(starts),
            "Period_Start": days["day"].take(starts),
            "Period_End": days["day"].take(ends),
            "Ratings": count,
            "Average_Stars": np.add.reduceat(stars, starts) / count,
        })

    return daily.groupBy("App").applyInArrow(
        divide, "App string, Period_Start date, Period_End date, Ratings long, Average_Stars double"
    )
