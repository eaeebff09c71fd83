"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierlake.session import cut_lineage


def _stars(edges: DataFrame, towards: str) -> DataFrame:
    """Link nodes to the smallest node in reach: each node's larger neighbours, or itself and its smaller ones."""
    if towards == "large":
        arcs = edges.union(edges.select("low", "high")).toDF("node", "next")
    else:
        arcs = edges.toDF("node", "next")
    least = arcs.groupBy("node").agg(F.min("next").alias("least")).select(
        F.col("node").alias("_node"), F.least("node", "least").alias("low"))
    linked = arcs.join(least, F.col("node") == F.col("_node"))
    if towards == "large":
        out = linked.where("next > node").select(F.col("next").alias("high"), "low")
    else:
        out = linked.select(F.col("next").alias("high"), "low").union(
            least.select(F.col("_node").alias("high"), "low"))
    return out.where("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link to another: node, component (its smallest node).

    ``links`` has two columns of long ids.  Rounds of large-star and small-star steps, each a grouped minimum and a
    join, turn every component into a star around its smallest node.  Nulls and links of a node to itself are ignored.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = cut_lineage(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                        .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct())
        state = now
        edges = cut_lineage(_stars(_stars(edges, "large"), "small"))
