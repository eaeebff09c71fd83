"""Removal of repeated passages, by hashing every sentence and line across all documents.

A text is cut into units that don't overlap: its sentences, and what stands without a full stop on a line.  Each unit is
kept where it occurs first, so whatever is removed can still be read there.  A unit alone may be repeated by chance: only
runs of repeated units with ``MIN_WORDS`` words go, whatever stands around them, and lines that are repeated as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierlake.llm.words import blocks
from carrierlake.session import scratch_path

MIN_WORDS = 8
#: A repeated line of fewer words stays, unless it is part of a longer run.
MIN_LINE_WORDS = 3
BLOCK_BYTES = 8_000_000
REMOVED = "array<struct<start:int,end:int,kept_doc_id:long,kept_start:int>>"
SENTENCE = re.compile(r"[^\s.!?][^\n.!?]*[.!?]*")


class Unit(NamedTuple):
    start: int
    end: int
    line: int
    words: int
    digest: bytes


def units(text: str | None) -> Iterator[Unit]:
    """The text's sentences in order; case and the kind of white space don't count for their digests."""
    text, line, before = text or "", 0, 0
    for sentence in SENTENCE.finditer(text):
        start, end = sentence.span()
        line += text.count("\n", before, start)
        before = end
        words = sentence[0].lower().split()
        yield Unit(start, end, line, len(words), xxhash.xxh3_128_digest(" ".join(words)))


def removable(text: str | None, seen: dict[tuple[int, bytes], dict]) -> list[dict]:
    """The spans to remove of a text; ``seen`` has the first occurrence of its repeated units by start and digest.

    A span reaches up to the next one if only white space or punctuation is between them.
    """
    own = list(units(text))
    first = [seen.get((u.start, u.digest)) for u in own]
    gone: set[int] = set()
    for key, least in ((lambda i: first[i] is not None, MIN_WORDS), (lambda i: own[i].line, MIN_LINE_WORDS)):
        for _, run in groupby(range(len(own)), key):
            run = list(run)
            if all(first[i] for i in run) and sum(own[i].words for i in run) >= least:
                gone.update(run)
    return [{"start": own[i].start, "end": own[i + 1].start if i + 1 in gone else own[i].end,
             "kept_doc_id": first[i]["doc_id"], "kept_start": first[i]["start"]} for i in sorted(gone)]


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """All documents: doc_id, the text that is left, and ``removed``, the spans that an earlier place has as well.

    The occurrence in the document with the smallest id, and there the first, stays; ``kept_doc_id`` and ``kept_start``
    name it.  Offsets count characters of the original texts.  Documents without an id or a text stay as they are, rows
    that are equal in both are the same document, and other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, BLOCK_BYTES):
            rows = [(doc_id, u.start, u.digest) for doc_id, text in zip(block["doc_id"].to_pylist(), block["text"].to_pylist(), strict=True)
                    for u in units(text)]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                zip(*rows, strict=True) if rows else ([],) * 3, (pa.int64(), pa.int32(), pa.binary()), strict=True)],
                ["doc_id", "start", "digest"])

    # Written as compressed columns: both steps below read the units from there.
    path = scratch_path(documents.sparkSession, "units")
    documents.where("doc_id is not null").mapInArrow(cut, "doc_id long, start int, digest binary").write.parquet(path)
    found = documents.sparkSession.read.parquet(path)
    place = F.struct("doc_id", "start")
    kept = found.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    kept_path = scratch_path(documents.sparkSession, "kept-units")
    # Stored, so that the join has a shuffle of its own, in which a very common unit can be split.
    kept.select(F.col("digest").alias("_digest"), "first").write.parquet(kept_path)
    again = found.join(documents.sparkSession.read.parquet(kept_path), F.col("digest") == F.col("_digest")).where(place != F.col("first"))
    seen = again.groupBy(F.col("doc_id").alias("_of")).agg(F.collect_list(F.struct("start", "digest", "first")).alias("seen"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, BLOCK_BYTES):
            texts, removed = block["text"].to_pylist(), []
            for i, (text, repeated) in enumerate(zip(texts, block["seen"].to_pylist(), strict=True)):
                spans = removable(text, {(s["start"], s["digest"]): s["first"] for s in repeated}) if repeated else []
                if spans:
                    ends, starts = [0, *(s["end"] for s in spans)], [*(s["start"] for s in spans), len(text)]
                    texts[i] = "".join(text[a:b] for a, b in zip(ends, starts, strict=True))
                removed.append(spans)
            yield pa.record_batch([block["doc_id"], pa.array(texts, pa.string()), pa.array(removed, pa.list_(pa.struct(
                [("start", pa.int32()), ("end", pa.int32()), ("kept_doc_id", pa.int64()), ("kept_start", pa.int32())])))],
                ["doc_id", "text", "removed"])

    return documents.join(seen, F.col("doc_id") == F.col("_of"), "left").select("doc_id", "text", "seen").mapInArrow(
        remove, f"doc_id long, text string, removed {REMOVED}")
