"""A Merkle manifest of a dataset: one root digest for all rows, and for every row the proof that it belongs to it.

The rows of a group are its tree's leaves, in order, and the groups' roots are the leaves of the tree above.  Leaves are
dealt in aligned blocks of ``FANOUT ** BLOCK_LEVELS``, each of which hashes its own subtree.  Then the blocks go through
a butterfly exchange: in round r, the blocks whose numbers differ only in the r-th digit to the base ``FANOUT`` swap the
digests they have reached, and each hashes the node above for itself.  After as many rounds as the tree has levels left,
every block holds its proof up to the root, and nothing has to be handed down again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrierlake.llm.numbering import number_within
from carrierlake.session import cut_lineage

#: Children of a node, and levels that are hashed within a block (729 leaves).
FANOUT = 3
BLOCK_LEVELS = 6

#: A level of a proof: how many siblings stand to the left, and the siblings from left to right.
_LEVEL = "struct<place:int,siblings:array<string>>"


def digest(*columns: Column) -> Column:
    """SHA-256 over all values, in lower-case hex; each counts with its length, and a null is told from every value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _node(children: Column) -> Column:
    return F.sha2(F.array_join(children, ""), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; the row is unchanged if that is the manifest's root."""
    return F.aggregate(proof, leaf, lambda below, level: _node(F.concat(
        F.slice(level["siblings"], F.lit(1), level["place"]), F.array(below),
        F.slice(level["siblings"], level["place"] + 1, F.lit(FANOUT)))))


def _runs(nodes: Column) -> Column:
    """The nodes above: one for every ``FANOUT`` consecutive ones."""
    starts = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(starts, lambda i: _node(F.slice(nodes, i * FANOUT + 1, F.lit(FANOUT))))


def _level(nodes: Column, at: Column) -> Column:
    """The level of a proof for the node at the 0-based place ``at``."""
    place = at % FANOUT
    first = at - place
    return F.struct(place.cast("int").alias("place"), F.concat(
        F.slice(nodes, first + 1, place), F.slice(nodes, at + 2, F.lit(FANOUT - 1) - place)).alias("siblings"))


def _exchange(nodes: DataFrame) -> DataFrame:
    """The root above each node and the node's proof, by rounds of swaps between the members of a group.

    ``nodes`` has the columns group, seat (0, 1, 2, ... within the group), seats and digest; ``digest`` becomes the
    root, and ``proof`` is added.  A node of the last, smaller part of a group answers for the missing ones as well.
    """
    state = nodes.withColumn("proof", F.array().cast(f"array<{_LEVEL}>"))
    most, width = nodes.agg(F.max("seats")).first()[0] or 0, 1
    while width < most:
        # seat = at * width + offset: the node that the seat has reached on this level, and its own copy of that node
        at, offset = F.floor(F.col("seat") / width), F.col("seat") % width
        last = F.floor((F.col("seats") - 1) / width)
        copies = F.least(F.lit(width), F.col("seats") - at * width)
        first = at - at % FANOUT
        partners = F.sequence(first, F.least(first + FANOUT - 1, last))
        offsets = F.sequence(offset, F.lit(width - 1).cast("long"), copies)
        seats = F.flatten(F.transform(partners, lambda p: F.transform(
            F.when(p == at, F.array(offset)).otherwise(offsets), lambda o: p * width + o)))
        sent = state.select("group", "seats", F.explode(seats).alias("to"), F.col("seat").alias("from"), at.alias("at"), "digest", "proof")
        own = F.col("from") == F.col("to")
        state = sent.where("to < seats").groupBy("group", "seats", F.col("to").alias("seat")).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("at", "digest"))), lambda n: n["digest"]).alias("run"),
            F.first(F.when(own, F.struct("digest", "proof")), ignorenulls=True).alias("own"))
        done = F.col("seats") <= width
        level = _level(F.col("run"), F.floor(F.col("seat") / width).cast("int") % FANOUT)
        state = state.select(
            "group", "seats", "seat", F.when(done, F.col("own.digest")).otherwise(_node(F.col("run"))).alias("digest"),
            F.when(done, F.col("own.proof")).otherwise(F.concat("own.proof", F.array(level))).alias("proof"))
        width *= FANOUT
    return cut_lineage(state)


def manifest(rows: DataFrame, group: str, order: str, leaf: Column, keep: list[str]) -> DataFrame:
    """One row for each of ``rows``: the columns ``keep``, leaf, subroot, root and proof.

    Groups follow each other by name and leaves by ``order``, both with nulls first, and rows that are equal in both by
    their digest.  While more than one node remains, every ``FANOUT`` consecutive ones become the SHA-256 of their
    digests.  ``proof`` holds the siblings on every level from the leaf up, which ``fold`` takes.  Names in ``keep`` may
    be any, and an empty table gives an empty manifest.
    """
    width = FANOUT ** BLOCK_LEVELS
    leaves = cut_lineage(rows.select(F.col(group).alias("group"), F.col(order).alias("order"), leaf.alias("leaf"),
                                     F.struct(*(F.col(c) for c in keep)).alias("kept")))
    ranged = leaves.repartitionByRange("group", "order", "leaf").sortWithinPartitions("group", "order", "leaf")
    placed = number_within(ranged, "group", "position").withColumn("seat", F.floor(F.col("position") / width))
    blocks = cut_lineage(placed.groupBy("group", "seat").agg(
        F.array_sort(F.collect_list(F.struct("position", "leaf", "kept"))).alias("held")))

    sizes = blocks.groupBy("group").agg(F.count("*").alias("seats"))
    subtrees = blocks.join(sizes.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group"))).select(
        "group", "seat", "seats", "held", F.transform("held", lambda h: h["leaf"]).alias("leaves"))
    # A group's only block stops at its root; the others all hash the same number of levels, the last one included.
    levels = F.aggregate(F.sequence(F.lit(1), F.lit(BLOCK_LEVELS)), F.array("leaves"), lambda done, _: F.when(
        (F.col("seats") > 1) | (F.size(F.element_at(done, -1)) > 1), F.concat(done, F.array(_runs(F.element_at(done, -1))))).otherwise(done))
    hashed = cut_lineage(subtrees.select("group", "seat", "seats", "held", levels.alias("levels")))

    within = _exchange(hashed.select("group", "seat", "seats", F.element_at(F.element_at("levels", -1), 1).alias("digest")))
    subroots = within.where("seat = 0").select("group", "digest").repartitionByRange("group").sortWithinPartitions("group")
    ranked = number_within(subroots.withColumn("all", F.lit(0)), "all", "seat")
    between = _exchange(ranked.select("all", "seat", F.lit(ranked.count()).cast("long").alias("seats"), "digest")
                        .withColumnRenamed("all", "group"))
    tops = ranked.select(F.col("group").alias("_group"), F.col("digest").alias("subroot"), "seat").join(
        between.select("seat", F.col("digest").alias("root"), F.col("proof").alias("top")), "seat").drop("seat")
    above = within.join(tops, F.col("group").eqNullSafe(F.col("_group"))).select(
        "_group", F.col("seat").alias("_seat"), "subroot", "root", F.concat("proof", "top").alias("above"))

    def proof(at: Column) -> Column:
        """From the leaf at the place ``at`` of its block up to the root."""
        below = F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), lambda nodes, i: _level(
            nodes, F.floor(at / F.pow(F.lit(FANOUT), i)).cast("int")))
        return F.concat(below, F.col("above"))

    entries = F.transform("held", lambda h, i: F.struct(h["kept"].alias("kept"), h["leaf"].alias("leaf"), proof(i).alias("proof")))
    return hashed.join(above, F.col("group").eqNullSafe(F.col("_group")) & (F.col("seat") == F.col("_seat"))).select(
        "subroot", "root", F.inline(entries)).select("kept.*", "leaf", "subroot", "root", "proof")
