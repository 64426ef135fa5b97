"""Connected components of a link table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.sources.scratch import materialize


def _digest(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
    return row[0], row[1]


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links(a, b)``.

    ``component`` is the smallest node reachable.  Links may repeat, point
    either way or lead from a node to itself; rows with a null are ignored.
    Nodes with no link to another node are not returned.

    Every round hangs the larger neighbours of each node, then the smaller
    ones, on the smallest neighbour (alternating large and small stars), so
    the number of rounds grows with the logarithm of the longest chain.  The
    minimum per node is combined before the shuffle and joined back, so a node
    with very many links is split like any skewed join.  Each round is written
    to the shared checkpoint folder, from where lost work restarts.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("a is not null and b is not null and u <> v").distinct())
    seen = _digest(edges)
    while seen[0]:
        both = edges.union(edges.select("v", "u")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("low"))
        least = least.select("node", F.least("node", "low").alias("low"))
        larger = (both.where("near > node").join(least, "node")
                  .select(F.col("near").alias("u"), F.col("low").alias("v")).distinct())
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(lowest, "u")
        edges = materialize(smaller.select(F.explode(F.array(
            F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
            .select("e.*").where("u <> v").distinct())
        now = _digest(edges)
        if now == seen:
            break
        seen = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(edges.select("v", "v")).distinct()
