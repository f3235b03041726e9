"""Linking records into entities by shared contact keys, transitively.

Records and keys form a bipartite graph (record id -- key). Connected
components are found by contracting it: every record joins the one with the
smallest hash among those that it shares a key with, the joined records become one,
and what is left of the graph goes into the next round. Because hashes are random, a
round removes a constant share of the records whatever their order, and finished groups
leave at once. Only one row per (record, key) pair is ever materialised, never the
pairs of records sharing a key, so a key shared by millions of records costs one
group, not a square. Each round is checkpointed to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.session import checkpoint_root


def splittable(df: DataFrame) -> DataFrame:
    """The same rows behind an exchange of their own.

    AQE splits a skewed join key only when both join inputs come straight from
    a shuffle. An aggregate that already lies partitioned by the join key would
    be joined inside its own stage, and the hot key on the other side would stay
    in one task; one more exchange of the (small) aggregated side restores the
    split.
    """
    return df.hint("rebalance")


def _followed(joined: DataFrame, later: DataFrame) -> DataFrame:
    """``node, root``, where the root is the one that the node's root has in ``later``, if any."""
    step = later.select(F.col("node").alias("_at"), F.col("root").alias("_next"))
    return (joined.join(splittable(step), F.col("root") == F.col("_at"), "left")
            .select("node", F.coalesce("_next", "root").alias("root")))


def connected_labels(nodes: DataFrame, memberships: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Component label (smallest node id) for every node.

    ``nodes``: one column ``node``. ``memberships``: ``node, key`` pairs.
    Labels compare as text by code point, or as numbers. Nodes without keys,
    and nodes whose keys nobody else holds, are their own component and never
    enter the loop.

    A round works on a graph that shrinks, and follows two steps at once: a node joins
    the one that its first choice has joined. A key or a node with a large part of
    all pairs is split across tasks in every one of the joins. The rounds only note
    which node joined which; these notes are followed backwards at the end.
    """
    checkpoint_root(nodes.sparkSession)
    members = memberships.select("node", "key").where(F.col("key").isNotNull() & F.col("node").isNotNull()).distinct()
    rounds: list[DataFrame] = []
    while True:
        first = (members.groupBy("key")
                 .agg(F.min(F.struct(F.xxhash64("node").alias("hash"), "node")).alias("first"),
                      F.count(F.lit(1)).alias("n"))
                 .where("n > 1").select("key", "first"))
        shared = members.join(splittable(first), "key").select("node", "key", "first").checkpoint(eager=True)
        if shared.isEmpty():
            break
        if len(rounds) == max_rounds:
            raise RuntimeError(f"groups still not joined after {max_rounds} rounds")
        chosen = shared.groupBy("node").agg(F.min("first")["node"].alias("root"))
        joined = _followed(chosen, chosen).checkpoint(eager=True)
        rounds.append(joined)
        members = shared.join(splittable(joined), "node").select(F.col("root").alias("node"), "key").distinct()
    if not rounds:
        return nodes.select("node").distinct().withColumn("label", F.col("node"))
    roots = rounds.pop()
    while rounds:
        roots = _followed(rounds.pop(), roots)
    labels = roots.groupBy("root").agg(F.min("node").alias("label"))
    labelled = roots.join(splittable(labels), "root").select("node", "label")
    return nodes.select("node").distinct().join(labelled, "node", "left").select(
        "node", F.coalesce("label", "node").alias("label"))


def resolve_entities(df: DataFrame, id_col: str, key_cols: list[str]) -> DataFrame:
    """``id, cluster_id, cluster_size`` linking ids that share any non-null key value."""
    nodes = df.select(F.col(id_col).alias("node")).where(F.col("node").isNotNull())
    pairs = [F.struct(F.col(id_col).alias("node"),
                      F.concat(F.lit(f"{i}:"), F.col(c)).alias("key"))
             for i, c in enumerate(key_cols)]
    memberships = df.select(F.inline(F.array(*pairs))).where(F.col("node").isNotNull())
    labels = connected_labels(nodes, memberships)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    # Every label has a size; as a left join it is left out where nobody asks for the sizes.
    return (labels.join(splittable(sizes), "label", "left")
            .select(F.col("node").alias(id_col), F.col("label").alias("cluster_id"),
                    "cluster_size"))
