"""Connected families of genres: genres are linked when one listing names both.

Connected components with parent pointers, in the style of Shiloach and
Vishkin. Every node starts as its own parent. Each round, for every link
(u, v) whose parent of u is smaller than the parent of v, both v and v's
parent are offered u's parent (hooking a whole tree onto a smaller
neighbouring tree, not just one node), each node keeps the smallest offer,
and then every node jumps to its parent's parent (shortcutting). Parents
are always nodes of the same component and only decrease, so the loop ends
when a round changes nothing; at that point every node points at the
smallest node of its component. Trees merge and flatten each round, so the
number of rounds grows roughly with the logarithm of the component size
(eight rounds for a 300-node chain in shuffled order, eleven for 3,000).

Every join looks up one row per node; late rounds point most nodes of a
large component at the same parent, so those joins are salted
(:func:`storelens.operators.joins.lookup_join`) to spread a hot parent over
several tasks.

Each round's pointers are written as a Parquet table under the shared
checkpoint folder and read back: the plan does not grow with the number of
rounds, a lost executor only recomputes the current round, and the
optimizer sizes each round from the files instead of compounding join
estimates.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.catalog import clean_apps
from storelens.operators.joins import lookup_join
from storelens.operators.metrics import distinct_genre_set, genre_pairs_per_listing
from storelens.session import new_run_folder


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder of this run and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(nodes: DataFrame, edges: DataFrame, folder: str | None = None) -> DataFrame:
    """Label each ``node`` with the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst``
    (either direction). Round tables go under ``folder`` (a fresh folder
    below ``spark.checkpoint.dir`` by default). Returns ``node, component``.
    """
    spark = nodes.sparkSession
    folder = folder or new_run_folder(spark, "connected_components")
    links = edges.select("src", "dst").union(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    )
    links = _materialize(links.distinct(), posixpath.join(folder, "links"))
    labels = _materialize(
        nodes.select("node", F.col("node").alias("component")).distinct(),
        posixpath.join(folder, "round-0"),
    )
    rounds = 0
    while True:
        rounds += 1
        src_parent = labels.select(F.col("node").alias("src"), F.col("component").alias("ps"))
        dst_parent = labels.select(F.col("node").alias("dst"), F.col("component").alias("pd"))
        downhill = lookup_join(lookup_join(links, src_parent, "src"), dst_parent, "dst").filter(
            F.col("ps") < F.col("pd")
        )
        offers = (
            downhill.select(F.col("dst").alias("node"), "ps")
            .union(downhill.select(F.col("pd").alias("node"), "ps"))
            .groupBy("node")
            .agg(F.min("ps").alias("offered"))
        )
        hooked = labels.join(offers, "node", "left").select(
            "node",
            F.col("component").alias("previous"),
            F.least("component", "offered").alias("component"),
        )
        parents = hooked.select(F.col("node").alias("component"), F.col("component").alias("grandparent"))
        jumped = lookup_join(hooked, parents, "component", "left").select(
            "node",
            F.least("component", "grandparent").alias("component"),
            (F.least("component", "grandparent") < F.col("previous")).alias("changed"),
        )
        jumped = _materialize(jumped, posixpath.join(folder, f"round-{rounds}"))
        labels = jumped.select("node", "component")
        if jumped.filter("changed").limit(1).count() == 0:
            return labels


def genre_components(catalog: DataFrame) -> DataFrame:
    """Each non-empty genre with its component (smallest genre text) and component size."""
    nodes = (
        clean_apps(catalog)
        .select(F.explode(distinct_genre_set()).alias("node"))
        .distinct()
    )
    edges = genre_pairs_per_listing(catalog).select(
        F.col("Genre_A").alias("src"), F.col("Genre_B").alias("dst")
    ).distinct()
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("Size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("Genre"), F.col("component").alias("Component"), "Size"
    )
