"""Placement of documents on shards by a weighted hash tree of regions, racks and shards.

Every shard draws an exponential number for a document, seeded by the document's id and the shard's name and divided
by the shard's weight.  A rack's draw is the smallest of its shards' draws, and a region's the smallest of its racks'.
A document goes down the tree to the smallest draw at each level, so each node gets documents in proportion to the
weight below it.  Since a node's draw changes only when a draw below it does, a heavier or new shard takes documents
only into itself, and a lighter or removed one only gives its own away; with separate draws for each level, a grown
region would also spread new documents over its unchanged racks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrierlake.llm.numbering import number_within

#: region -> rack -> shard -> weight
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2


def even_tree(shards: int) -> Tree:
    """A tree of equally heavy shards, four to a rack and two racks to a region."""
    tree: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK
        tree.setdefault(f"region{rack // RACKS_PER_REGION}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def _draw(key: Column, shard: int, weight: float) -> Column:
    """-ln(u) / weight, with u in (0, 1) from the upper 53 bits of a hash."""
    u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"shard-{shard}")), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(u) / F.lit(weight)


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that ``key`` belongs to; shards of weight 0 get nothing, a null key is a key like any other."""
    def smallest(nodes: list[Column]) -> Column:
        return F.array_min(F.array(*nodes))

    regions = []
    for racks in tree.values():
        drawn = [smallest([F.struct(_draw(key, shard, weight).alias("draw"), F.lit(shard).alias("shard"))
                           for shard, weight in shards.items() if weight > 0])
                 for shards in racks.values() if any(weight > 0 for weight in shards.values())]
        if drawn:
            regions.append(smallest(drawn))
    if not regions:
        raise ValueError("the tree has no shard with a weight above 0")
    return smallest(regions)["shard"]


def place_documents(documents: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot and, with ``grown``, its shard in that tree.

    ``size`` is the text's UTF-8 length plus 1 (a null text counts as empty), and ``slot`` numbers a shard's documents
    without gaps from 0.  Rows with equal ids share a shard and get slots of their own.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        (shard_of(F.col("doc_id"), grown) if grown else F.lit(None)).cast("int").alias("grown_shard"))
    return number_within(placed, "shard", "slot").select(
        "doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")
