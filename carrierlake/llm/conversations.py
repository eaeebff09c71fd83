"""Repair of conversations with missing, repeated, empty or wrongly attributed turns.

A sound conversation may open with a system turn and then alternates between user and assistant, user first.  What
matters of a turn for its repair is one letter, its role and fault, so a conversation is a word, and many conversations
are the same word or end alike.  The distinct words are sorted from their ends and share their endings as nodes of one
automaton.  For each node, and each role that could come before it, the cheapest way to repair the rest is found once.
Texts are only read to find the faults and, by their places, to write the repaired conversations.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrierlake.llm.numbering import number_within
from carrierlake.session import cut_lineage

#: What an edit costs; keeping a turn is free unless its text is cut off.
DELETE, INSERT, RELABEL, CUT_OFF = 4, 3, 3, 3

# Where a repaired conversation can stand, and where the role that comes next, user or assistant, leads it.
START, SYSTEM, USER, ASSISTANT = range(4)
FITTING = ("user", "user", "assistant", "user")
AFTER = (USER, USER, ASSISTANT, USER)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}

#: The letter of a turn that has to go; others have their role's first letter, or x, as a capital if they are cut off.
GONE = "d"
#: For each standing the cost of all edits to come and the first of them: here where no turn is left.
END = ((0, ""), (2 * INSERT, "I"), (INSERT, "I"), (0, ""))
BLANKS = r"[\x20\x09-\x0D]"
_CHUNK = 4096
_TOGETHER = 1_000_000


class Repaired(NamedTuple):
    """``report`` has a row for each conversation, ``turns`` one for each turn after the repair."""

    report: DataFrame
    turns: DataFrame


def node(letter: str, rest: tuple) -> tuple:
    """The cheapest edits from a turn on, given those for the turns after it; ties go to the first letter of the alphabet.

    The edits at hand all have different letters, so the first one settles which of two equally cheap rows of edits is
    smaller.
    """
    best, extra = [], CUT_OFF * letter.isupper()
    for standing in range(4):
        ways = [(rest[standing][0] + DELETE, "D")]
        if letter != GONE:
            ways.append((rest[AFTER[standing]][0] + RELABEL + extra, "R"))
            kept = KEPT.get((standing, letter.lower()))
            if kept is not None:
                ways.append((rest[kept][0] + extra, "K"))
        best.append(min(ways))
    user = min(best[USER], (best[ASSISTANT][0] + INSERT, "I"))
    assistant = min(best[ASSISTANT], (best[USER][0] + INSERT, "I"))
    return (*(min(best[s], (user[0] + INSERT, "I")) for s in (START, SYSTEM)), user, assistant)


def edits(word: str, nodes: list[tuple]) -> tuple[str, list[dict]]:
    """The edits of a conversation, and the turns they leave: each one's old place and its new role, if it has them."""
    standing, at, audit, turns = START, 0, [], []
    while edit := nodes[len(word) - at][standing][1]:
        audit.append(edit)
        if edit != "D":
            kept = edit == "K"
            turns.append({"position": None if edit == "I" else at, "role": None if kept else FITTING[standing]})
            standing = KEPT[standing, word[at].lower()] if kept else AFTER[standing]
        at += edit != "I"
    return "".join(audit), turns


def cheapest_edits(words: DataFrame) -> DataFrame:
    """For each distinct value of the column ``word``: cost, audit (K keep, R relabel, D delete, I insert) and turns."""
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, before, found, size = [END], "", [], 0  # nodes[k] stands for the last k letters of the word before
        schema = pa.schema([("word", pa.string()), ("cost", pa.int64()), ("audit", pa.string()),
                            ("turns", pa.list_(pa.struct([("position", pa.int64()), ("role", pa.string())])))])
        for batch in batches:
            for word in batch["word"].to_pylist():
                back = word[::-1]
                shared = len(commonprefix([back, before]))
                del nodes[shared + 1:]
                for letter in back[shared:]:
                    nodes.append(node(letter, nodes[-1]))
                before = back
                audit, turns = edits(word, nodes)
                found.append({"word": word, "cost": nodes[-1][START][0], "audit": audit, "turns": turns})
                size += len(audit)
                if size > _TOGETHER:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found, size = [], 0
        yield pa.RecordBatch.from_pylist(found, schema)

    ending = F.reverse("word")
    return words.select("word").distinct().repartitionByRange(ending).sortWithinPartitions(ending).mapInArrow(
        repair, "word string, cost long, audit string, turns array<struct<position:long,role:string>>")


def _joined(rows: DataFrame, *letters: str) -> DataFrame:
    """Each conversation's letters in order; long conversations are put together from parts."""
    def in_order(place: str) -> list[Column]:
        return [F.array_join(F.array_sort(F.collect_list(F.struct(place, c)))[c], "").alias(c) for c in letters]

    parts = rows.groupBy("conv_id", F.floor(F.col("position") / _CHUNK).alias("part")).agg(*in_order("position"))
    return parts.groupBy("conv_id").agg(*in_order("part"))


def _same_turn(a: DataFrame, b: DataFrame) -> Column:
    return a["conv_id"].eqNullSafe(b["_conv"]) & (a["position"] == b["_position"])


def repair_conversations(conversations: DataFrame) -> Repaired:
    """Find the faults of all conversations and mend each at the least cost.

    Turns follow each other by ``turn``, nulls first, then by role and text.  A turn is blank without a character other than
    white space, else duplicate if role and text are those of an earlier turn, else truncated if it doesn't end in one of
    ``.!?``.  Blank and duplicate turns go; others may stay, get the other role or go, and empty turns may be added.

    ``report``: conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate, truncated, illegal
    (neighbouring turns whose roles can't follow each other), cost and audit.  ``turns``: conv_id, place, role, text;
    a conversation of which nothing is left has none.  A null text is blank, a null role one that doesn't fit, and rows
    without conv_id form a conversation.  Other columns are ignored.
    """
    order = ["conv_id", "turn", "role"]
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text",
                                F.sha2(F.to_json(F.struct("role", "text")), 256).alias("_same"))
    placed = number_within(rows.repartitionByRange(*order, F.left("text", F.lit(50))).sortWithinPartitions(*order, "text"),
                           "conv_id", "position")
    bare = F.regexp_replace(F.coalesce("text", F.lit("")), f"{BLANKS}+$", "")
    initial = F.coalesce(F.nullif(F.left("role", F.lit(1)), F.lit("")), F.lit(" "))
    turns = cut_lineage(placed.select("conv_id", "position", "turn", "_same", initial.alias("initial"), (bare == "").alias("empty"),
                                      (~F.right(bare, F.lit(1)).isin(*".!?")).alias("open")))
    # The first of equal turns is found by its place, so that a line repeated very often is no key of a join.
    first = turns.groupBy("conv_id", "_same").agg(F.min("position").alias("_position")).select(
        F.col("conv_id").alias("_conv"), "_position")
    fault = (F.when(F.col("empty"), "blank").when(F.col("_position").isNull(), "duplicate").when(F.col("open"), "truncated"))
    letter = F.when(F.col("initial").isin(*"sua"), F.col("initial")).otherwise("x")
    judged = cut_lineage(turns.join(first, _same_turn(turns, first), "left").withColumn("fault", fault).select(
        "conv_id", "position", "turn", "fault", "initial", F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(
            F.col("fault") == "truncated", F.upper(letter)).otherwise(letter).alias("word")))

    counts = judged.groupBy(F.col("conv_id").alias("_conv")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")))
    words = cut_lineage(_joined(judged, "initial", "word"))
    ways = cut_lineage(cheapest_edits(words))
    mended = words.join(ways.withColumnRenamed("word", "_word"), F.col("word") == F.col("_word"))
    illegal = F.length("initial") - 1 - F.regexp_count("initial", F.lit("(?=su|ua|au)"))
    report = mended.join(counts, F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", illegal.cast("long").alias("illegal"), "cost", "audit")

    left = mended.select(F.col("conv_id"), F.posexplode("turns").alias("place", "t")).select(
        "conv_id", "place", F.col("t.position").alias("position"), F.col("t.role").alias("new_role"))
    source = placed.select(F.col("conv_id").alias("_conv"), F.col("position").alias("_position"), "role", "text")
    return Repaired(report, left.join(source, _same_turn(left, source), "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))
