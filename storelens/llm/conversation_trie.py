"""The prefix trie of all conversations, built by peeling turns off their ends.

Each sequence of first turns that occurs is a node; the conversations that start
with it are its members. The trie is built from its deepest level upwards. At a
level, the conversations that end there join the nodes that survived from below.
All are grouped by their path, which merges equal ones to the nodes of the level
and sums up what their subtrees hold. Then every node loses its last turn and goes
on to the level above. So nodes are found and measured in the same pass, and no
task ever holds the conversations of a common beginning: grouping merges them
within each task before anything is shuffled.

Only levels at which different conversations meet need a round. Equal conversations
are first merged to one path. Beyond the last turn that a path shares with another
one, it has a tail of its own, which is peeled in one go.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.tables import stored
from storelens.operators.joins import hot_lookup_join, lookup_join, scan_position
from storelens.session import new_run_folder

WORD = r"[^\x20\x09-\x0D]+"
ROOT = "named_struct('a', 0L, 'b', 0L)"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv`` (a struct of its id) and its ``path`` of nodes, with each one's words.

    A node's key is 128 bits made of all turns up to it and their places.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.select(
        F.struct("conv_id").alias("conv"),
        "turn",
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(text, role).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv").orderBy("turn", "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = hashed.withColumn("depth", F.row_number().over(order))
    keyed = placed.select(
        "conv",
        "depth",
        F.struct(*[F.bit_xor(F.xxhash64("depth", "a", "b", F.lit(k))).over(so_far).alias(k) for k in "ab"]).alias("key"),
        "words",
    )
    paths = keyed.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("depth", "key", "words"))).alias("path"))
    if conversations is None:
        return paths
    return conversations.select(F.struct("conv_id").alias("conv")).distinct().join(paths, "conv", "full").select(
        "conv", F.coalesce("path", F.array().cast(paths.schema["path"].dataType)).alias("path")
    )


def _key_at(path: Column, depth: Column) -> Column:
    """The key of the node at ``depth`` of a path; the root has depth 0."""
    return F.coalesce(F.get(path, depth - 1)["key"], F.expr(ROOT))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node at which each conversation ends.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name further ids
    whose conversations have no turns. Turns stand in the order of ``turn``, nulls first;
    ties stand in a fixed order, and repeated rows are repeated turns. Null roles and
    texts count as empty. Rows of a null ``conv_id`` form one conversation, which is the
    smallest. Other columns are not read. Without conversations there is no node.

    Nodes have ``node`` (their key), ``conv_id`` (the smallest member), ``depth``,
    ``parent_conv_id`` (the parent's ``conv_id``), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes of the subtree) and ``saved_tokens`` (over the subtree,
    the words that members beyond the first need not repeat). The second table has
    ``conv_id, node``. A conversation's path is held in one row, at about 50 bytes a turn.
    """
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    own = _key_at(F.col("path"), F.size("path"))
    classes = stored(
        paths.groupBy(own.alias("node")).agg(
            F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), F.first("path").alias("path")
        ),
        "conversation-classes",
    )
    steps = classes.select("node", F.explode("path").alias("step")).select("node", "step.depth", "step.key")
    met = steps.groupBy("key").agg(F.count(F.lit(1)).alias("paths")).filter("paths > 1").select("key")
    shared = lookup_join(steps, met, "key").groupBy("node").agg(F.max("depth").alias("shared"))
    entering = stored(
        classes.join(shared, "node", "left").withColumn("shared", F.coalesce("shared", F.lit(0))), "conversation-tails"
    )

    folder = new_run_folder(turns.sparkSession, "conversation-trie")
    more = F.col("n_convs") - 1
    step = F.col("path")[F.col("depth") - 1]
    beyond = F.slice("path", F.col("depth"), F.size("path"))
    entering.filter(F.size("path") > F.col("shared")).withColumn(
        "depth", F.explode(F.sequence(F.col("shared") + 1, F.size("path")))
    ).select(
        step["key"].alias("node"),
        _key_at(F.col("path"), F.col("depth") - 1).alias("parent"),
        "conv",
        "depth",
        "n_convs",
        (F.col("depth") < F.size("path")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        (more * F.aggregate(beyond, F.lit(0).cast("long"), lambda total, x: total + x["words"])).alias("saved_tokens"),
    ).write.parquet(posixpath.join(folder, "level=tails"))

    tail = F.slice("path", F.col("shared") + 1, F.size("path"))
    goes_on = (F.size("path") > F.col("shared")).cast("long")
    entries = entering.select(
        F.slice("path", F.lit(1), F.col("shared")).alias("path"),
        "conv",
        "n_convs",
        goes_on.alias("n_children"),
        goes_on.alias("n_leaves"),
        (more * F.aggregate(tail, F.lit(0).cast("long"), lambda total, x: total + x["words"])).alias("saved_tokens"),
    )
    survivors = None
    for depth in range(entering.agg(F.max("shared")).first()[0] or 0, -1, -1):
        level = entries.filter(F.size("path") == depth)
        merged = (
            (level if survivors is None else level.union(survivors))
            .groupBy(_key_at(F.col("path"), F.lit(depth)).alias("node"))
            .agg(
                F.first("path").alias("path"),
                F.min("conv").alias("conv"),
                *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
            )
        )
        words = F.coalesce(F.get("path", F.lit(depth - 1))["words"], F.lit(0))
        place = posixpath.join(folder, f"level={depth}")
        merged.select(
            "node",
            F.when(F.lit(depth > 0), _key_at(F.col("path"), F.lit(depth - 1))).alias("parent"),
            "conv",
            F.lit(depth).alias("depth"),
            "n_convs",
            "n_children",
            F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
            (F.col("saved_tokens") + more * words).alias("saved_tokens"),
            "path",
        ).write.parquet(place)
        survivors = turns.sparkSession.read.parquet(place).select(
            F.slice("path", F.lit(1), F.lit(max(depth - 1, 0))).alias("path"),
            "conv",
            "n_convs",
            F.lit(1).cast("long").alias("n_children"),
            "n_leaves",
            "saved_tokens",
        )
    columns = "node struct<a: long, b: long>, parent struct<a: long, b: long>, conv struct<conv_id: {}>, depth int, n_convs long, n_children long, n_leaves long, saved_tokens long"
    nodes = turns.sparkSession.read.schema(columns.format(turns.schema["conv_id"].dataType.simpleString())).parquet(folder)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv"))
    known = hot_lookup_join(nodes, parents, "parent", "left", salt_by=scan_position())
    return known.select(
        "node",
        "conv.conv_id",
        F.col("depth").cast("long").alias("depth"),
        F.col("parent_conv.conv_id").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    ), paths.select("conv.conv_id", own.alias("node"))
