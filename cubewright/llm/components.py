"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.llm.storage import written

MOST_ROUNDS = 60


def _towards_least(edges: DataFrame) -> DataFrame:
    """One round: hang each node's larger neighbours, then its smaller ones, on its least."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    large = both.hint("merge").join(least, "node").where("other > node").select(F.col("other").alias("node"), "root").distinct()
    # Every row now points from a node to a smaller one.
    smallest = large.groupBy("node").agg(F.min("root").alias("least"))
    small = large.hint("merge").join(smallest, "node")
    return (
        small.select("node", "least")
        .union(small.where("root > least").select("root", "least"))
        .distinct()
        .toDF("high", "low")
    )


def smallest_reachable(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(fingerprint, label)``: the least ``least_key`` in each linked node's component.

    ``pairs`` has links ``low < high``; ``nodes`` gives every linked node's
    ``least_key``. Each round replaces the links by fewer and shorter ones of
    the same components, until all of a component hang on its smallest node.
    Links stay in written tables and are joined by shuffles, never broadcast;
    only their number and a checksum reach the driver. Without links the result is empty.
    """
    edges = pairs.select("high", "low")
    state = None
    for _ in range(MOST_ROUNDS):
        edges = written(_towards_least(edges), "component_links")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if now == state:
            break
        state = now
    else:
        raise RuntimeError(f"components did not settle in {MOST_ROUNDS} rounds")
    roots = edges.select(F.col("high").alias("fingerprint"), F.col("low").alias("root"))
    member = nodes.hint("merge").join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    labels = member.groupBy("root").agg(F.min("least_key").alias("label"))
    return member.hint("merge").join(labels, "root").select("fingerprint", "label")
