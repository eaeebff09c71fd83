"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

With up to d differing bits and d // 2 + 1 segments, one segment differs in at most one bit.  Every fingerprint is
therefore indexed under each of its segments with each single bit left out; fingerprints that are near share a key.
Within a key the distances are verified, and as many links are kept as are needed to connect what is connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrierlake.llm.components import connected_components
from carrierlake.llm.words import blocks, split_words
from carrierlake.session import cut_lineage

SEED = 42
BITS = 64
#: Bytes of text handled at once in a task.
BLOCK_BYTES = 4_000_000
#: Keys with up to so many fingerprints are compared place by place for all keys at once.
FEW = 8


def fingerprints_of(texts: pa.Array, shingle: int) -> np.ndarray:
    """For each text, the bits set in over half of its word shingles' XXH64 values, repeats counted; 0 without words."""
    words, counts = split_words(pc.ascii_lower(texts))
    ends = (np.frombuffer(words.buffers()[1], dtype=np.int32)[words.offset:][:len(words) + 1].astype(np.int64)
            + np.arange(len(words) + 1))  # of each word before, with a space after each
    joined = b" ".join(pc.cast(words, pa.binary()).to_pylist())
    first = ends[0]
    digest, marks, at = xxhash.xxh64_digest, np.zeros(len(counts), dtype=np.uint64), 0
    for i, count in enumerate(counts.tolist()):
        if count:
            own = ends[at:at + count + 1] - first
            many = max(count - shingle + 1, 1)
            cuts = zip(own[:many].tolist(), (own[-many:] - 1).tolist(), strict=True)
            digests = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in cuts]), dtype=np.uint8)
            ones = np.unpackbits(digests.reshape(many, 8), axis=1).sum(axis=0, dtype=np.int32)
            marks[i] = int.from_bytes(np.packbits(2 * ones > many).tobytes(), "big")
        at += count
    return marks


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint (a signed long) of every document; other columns are ignored."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, BLOCK_BYTES):
            marks = fingerprints_of(block["text"], shingle)
            yield pa.record_batch([block["doc_id"], pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        each, "doc_id long, fingerprint long")


def deletion_keys(fingerprint: Column, distance: int) -> Column:
    """One key for each bit: the segment that the bit is in, without it, and the bit's number."""
    segments = distance // 2 + 1
    bounds = [BITS * i // segments for i in range(segments + 1)]
    keys = []
    for low, high in zip(bounds, bounds[1:], strict=False):
        for bit in range(low, high):
            mask = ((1 << high) - (1 << low)) & ~(1 << bit)
            signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
            keys.append(F.xxhash64(fingerprint.bitwiseAND(F.lit(signed)), F.lit(bit)))
    return F.array(*keys)


def differing_bits(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of a signed number, numpy counts the absolute value's bits


def spanning_links(marks: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of one key which are connected by near pairs: a forest, not all pairs.

    Each fingerprint is compared only with those that nothing has reached yet.
    """
    links, rest = [], marks
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            mark = reached.pop()
            near = differing_bits(rest, mark) <= distance
            links += [(mark, other) for other in rest[near]]
            reached += rest[near].tolist()
            rest = rest[~near]
    return links


def near_links(marks: DataFrame, distance: int) -> DataFrame:
    """Links between distinct fingerprints at up to ``distance`` bits: enough to connect every component."""
    def links(keys: np.ndarray, marks: np.ndarray) -> list[np.ndarray]:
        starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        sizes = np.diff(starts, append=len(keys))
        found = []
        few = np.repeat(sizes <= FEW, sizes)
        for step in range(1, FEW):
            same = few[step:] & (keys[step:] == keys[:-step])
            near = same & (differing_bits(marks[step:], marks[:-step]) <= distance)
            found.append(np.column_stack([marks[step:][near], marks[:-step][near]]))
        for start, size in zip(starts[sizes > FEW], sizes[sizes > FEW], strict=True):
            found.append(np.array(spanning_links(marks[start:start + size], distance), dtype=np.int64).reshape(-1, 2))
        return found

    def within(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = marks = np.empty(0, dtype=np.int64)
        for frame in frames:
            keys, marks = np.append(keys, frame["key"]), np.append(marks, frame["mark"])
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on in the next frame
            if cut:
                yield pd.DataFrame(np.concatenate(links(keys[:cut], marks[:cut])), columns=["a", "b"]).drop_duplicates()
                keys, marks = keys[cut:], marks[cut:]
        if len(keys):
            yield pd.DataFrame(np.concatenate(links(keys, marks)), columns=["a", "b"]).drop_duplicates()

    keyed = marks.select(F.explode(deletion_keys(F.col("mark"), distance)).alias("key"), "mark")
    return (keyed.repartition("key").sortWithinPartitions("key")
            .mapInPandas(within, "a long, b long").distinct())


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id in reach.

    Documents are linked if their fingerprints differ in at most ``distance`` bits.  Null and empty texts have the
    fingerprint 0 and are linked like any other.  A document without an id keeps its row; its component is named by
    the smallest id there, or null if there is none.
    """
    marked = cut_lineage(fingerprints(documents, shingle))
    classes = cut_lineage(marked.groupBy(F.col("fingerprint").alias("mark")).agg(F.min("doc_id").alias("least")))
    components = connected_components(near_links(classes.select("mark"), distance))
    grouped = classes.join(components, F.col("mark") == F.col("node"), "left").select(
        "mark", "least", F.coalesce("component", "mark").alias("component"))
    named = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    names = grouped.join(named, "component").select("mark", "component_id")
    return marked.join(names, F.col("fingerprint") == F.col("mark")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The documents without near duplicates: of each component the one with the smallest id, and those without ids."""
    extra = near_duplicates(documents, shingle, distance).where("doc_id != component_id").select(
        F.col("doc_id").alias("_extra_id"))
    return documents.join(extra, documents["doc_id"] == F.col("_extra_id"), "left_anti")
