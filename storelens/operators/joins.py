"""Joining row-level data to a table that holds at most one row per key.

A plain equi-join sends every row of a key to one task. When one app holds a
large share of the listings (or of identical copies of one listing), that
task does a large share of the work alone. ``lookup_join`` spreads the rows
side over ``salts`` slots and copies each lookup row into every slot, so the
rows of one key are joined by ``salts`` tasks. The lookup side, already
aggregated to one row per key, is the one that grows ``salts``-fold; results
are exactly those of the plain join.

The slot of a row must be the same if a task is re-run after a lost
executor. By default it is a hash of the row's content, which always is.
Identical copies of a row share that hash, so to split a large group of
copies pass :func:`scan_position`, which numbers rows by their position in
the input files and is reproducible as long as the rows come straight from
a file scan through narrow transformations (not from a shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 8
SALT = "_salt"
HOT = "_hot"

# Hot-key salting: a key with more than 1 / HOT_SHARE of the rows is spread over HOT_SALTS slots.
HOT_SHARE = 256
HOT_SALTS = 64


def scan_position() -> Column:
    """Row number within the input splits; reproducible only for rows read directly from files."""
    return F.monotonically_increasing_id()


def salted_rows(rows: DataFrame, salts: int = DEFAULT_SALTS, salt_by: Column | None = None) -> DataFrame:
    """``rows`` with a slot number in [0, salts) from ``salt_by`` (default: a hash of all columns)."""
    basis = salt_by if salt_by is not None else F.xxhash64(*[F.col(c) for c in rows.columns])
    return rows.withColumn(SALT, F.pmod(basis, F.lit(salts)))


def replicated_lookup(lookup: DataFrame, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Every lookup row once per slot number."""
    return lookup.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    salts: int = DEFAULT_SALTS,
    salt_by: Column | None = None,
) -> DataFrame:
    """``rows`` joined on ``key`` to ``lookup`` (one row per key): key first, then rows, then lookup columns."""
    joined = salted_rows(rows, salts, salt_by).join(replicated_lookup(lookup, salts), [key, SALT], how)
    return joined.drop(SALT)


def hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that hold more than 1 / ``HOT_SHARE`` of all rows, hence fewer than ``HOT_SHARE``."""
    total = rows.agg(F.count(F.lit(1))).scalar()
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.filter(F.col("_rows") * HOT_SHARE > total).select(key)


def hot_salted(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salts: int = HOT_SALTS,
    salt_by: Column | None = None,
    counted: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Both join inputs with a ``_salt`` column that spreads only the heaviest keys over ``salts`` slots.

    The heavy keys are found first (:func:`hot_keys`, fewer than ``HOT_SHARE``
    values, so broadcasting them is bounded). Rows of other keys keep slot 0
    and their lookup row is not copied, so the lookup side grows by at most
    ``HOT_SHARE * salts`` rows however large it is. ``counted`` is where the heavy keys
    are looked for: the table that ``rows`` come from, if preparing them is costly.
    """
    hot = F.broadcast(hot_keys(rows if counted is None else counted, key).withColumn(HOT, F.lit(True)))
    basis = salt_by if salt_by is not None else F.xxhash64(*[F.col(c) for c in rows.columns])
    salted = (
        rows.join(hot, key, "left")
        .withColumn(SALT, F.when(F.col(HOT), F.pmod(basis, F.lit(salts))).otherwise(F.lit(0)))
        .drop(HOT)
    )
    copies = F.when(F.col(HOT), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    spread = lookup.join(hot, key, "left").withColumn(SALT, F.explode(copies)).drop(HOT)
    return salted, spread


def hot_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    salts: int = HOT_SALTS,
    salt_by: Column | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """:func:`lookup_join` that spreads only the heaviest keys, each over ``salts`` slots; see :func:`hot_salted`."""
    salted, spread = hot_salted(rows, lookup, key, salts, salt_by, counted)
    return salted.join(spread, [key, SALT], how).drop(SALT)


def split_by_weight(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` of ordinary keys, each key whole in one task, and those of the heaviest keys (:func:`hot_keys`), left as they lie.

    Steps that group the first part by ``key`` and further columns need no other shuffle. The second part
    takes the same steps with the shuffles that Spark then adds. Rows without a key are left out.
    """
    hot = F.broadcast(hot_keys(rows, key))
    return rows.filter(F.col(key).isNotNull()).join(hot, key, "left_anti").repartition(key), rows.join(hot, key, "left_semi")
