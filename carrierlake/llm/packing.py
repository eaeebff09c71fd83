"""Packing of tokenised documents into training sequences of a fixed length.

The plan is made from the number of pieces of each length, not from the pieces: best-fit decreasing over at most
``capacity`` counts.  Each piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from itertools import chain
from unicodedata import is_normalized
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carrierlake.llm.numbering import number_within
from carrierlake.llm.words import blocks, number_words, release_memory, split_words
from carrierlake.session import cut_lineage, scratch_path

#: Bytes of text whose distinct words are encoded at once in a task, and words (a longer text's: all) whose ids are then laid out.
BLOCK_BYTES, LAID_OUT = 16_000_000, 250_000

PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLAN_COLUMNS = ["length", "first_rank", "count", "first_sequence", "offset", "per_sequence"]


class Alphabet(dict):
    """For str.translate: characters as the tokenizer's vocabulary writes them, or BROKEN where one isn't a letter."""

    BROKEN = "\uffff"

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        normal = self.tokenizer.normalizer.normalize_str(chr(code))
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        self[code] = pieces[0][0] if len(pieces) == 1 and normal.isalpha() else self.BROKEN
        return self[code]


class WordIds:
    """Token ids of single words, for vocabularies whose tokens never span white space.

    A word of letters only, with at most one sign after it, goes straight to the tokenizer's merges once its letters
    are in the vocabulary's alphabet.  Any other word takes the tokenizer's whole way.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.alphabet = Alphabet(self.tokenizer)
        self.signs = {sign: self.whole(sign) for sign in ".,;:!?)\"-"}

    def whole(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def __call__(self, word: str) -> list[int]:
        core, sign = (word[:-1], self.signs[word[-1]]) if word[-1] in self.signs else (word, [])
        if not core.isalpha() or not core.isascii() and not is_normalized("NFC", core):
            return self.whole(word)
        letters = core.translate(self.alphabet)
        if Alphabet.BROKEN in letters:
            return self.whole(word)
        return [token.id for token in self.tokenizer.model.tokenize(letters)] + sign


def document_ids(texts: pa.Array, word_ids: WordIds, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts at a time: their places, their ids in a row, each text followed by ``end_id``, and where each ends."""
    words, counts = split_words(texts)
    codes, vocabulary = number_words(words)
    codes = np.insert(codes.astype(np.int32), counts.cumsum(), len(vocabulary))  # the end of a text is one more word
    del words
    ids = [*map(word_ids, vocabulary.to_pylist()), [end_id]]
    lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
    flat = np.fromiter(chain.from_iterable(ids), dtype="<u4", count=lengths.sum())
    del ids
    starts, last = lengths.cumsum() - lengths, (counts + 1).cumsum()
    for some in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(last // LAID_OUT)) + 1):
        own = codes[last[some[0]] - counts[some[0]] - 1:last[some[-1]]]
        each = lengths[own]
        ends = each.cumsum()
        yield some, flat[np.repeat(starts[own] - ends + each, each) + np.arange(ends[-1])], ends[own == len(vocabulary)]


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """The pieces of each document: doc_id, piece, start, length, ids_crc32 and, if asked for, the ids themselves.

    ``tokenizer`` names a file that every executor can read, whose tokens never span white space.  A document is its
    ids and then ``end_id``; a null text counts as empty.  Only documents longer than ``capacity`` are cut.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = WordIds(tokenizer)
        for doc_id, (some, ids, ends) in ((block["doc_id"], laid_out) for block in blocks(batches, BLOCK_BYTES)
                                          for laid_out in document_ids(block["text"], word_ids, end_id)):
            sizes = np.diff(ends, prepend=0)
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(some)), pieces)
            piece = np.arange(len(row)) - np.repeat(pieces.cumsum() - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, sizes[row] - start)
            first = (ends - sizes)[row] + start
            own = [ids[a:a + n] for a, n in zip(first, length, strict=True)]
            columns = [doc_id.take(pa.array(some[row])), pa.array(piece, pa.int32()), pa.array(start),
                       pa.array(length), pa.array([crc32(x.tobytes()) for x in own], pa.int64())]
            if with_ids:
                columns.append(pa.array([x.astype(np.int32) for x in own], pa.list_(pa.int32())))
            yield pa.record_batch(columns, names)
            release_memory()

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, PIECE_COLUMNS + (", ids array<int>" if with_ids else ""))


def plan_sequences(counts: Mapping[int, int], capacity: int) -> pd.DataFrame:
    """Best-fit decreasing over counts: where the pieces of each length go, in runs of ranks.

    Of a row's run, the piece at place i goes to sequence first_sequence + i // per_sequence, at
    offset + (i % per_sequence) * length.  Sequences with equal room left stay together as one run, so the plan's size
    follows the number of different lengths and not the number of pieces.
    """
    rooms: list[int] = []  # the different amounts of room left, ascending
    runs: dict[int, list[tuple[int, int]]] = {}  # room -> (first sequence, how many)
    plan, sequences = [], 0

    def leave(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in runs:
                insort(rooms, room)
                runs[room] = []
            runs[room].append((first, many))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, many = runs[room].pop()
                if not runs[room]:
                    del runs[room], rooms[at]
            else:
                room, first = capacity, sequences
                many = -(-left // (capacity // length))
                sequences += many
            per = room // length
            full = min(many, left // per)
            if full:
                plan.append((length, rank, full * per, first, capacity - room, per))
                leave(room - per * length, first, full)
            rank, left = rank + full * per, left - full * per
            if full < many and left:  # fewer pieces than fit into one more sequence
                plan.append((length, rank, left, first + full, capacity - room, per))
                leave(room - left * length, first + full, 1)
                full, left = full + 1, 0
            leave(room, first + full, many - full)
    return pd.DataFrame(plan, columns=PLAN_COLUMNS, dtype=np.int64)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to rows with a ``length`` of 1 to ``capacity``; an empty table stays empty."""
    ranked = number_within(pieces, "length", "_rank")
    # At most one row per possible length comes to the driver.
    counts = {int(r["length"]): r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_sequences(counts, capacity).sort_values(["length", "first_rank"])
    at = {name: plan[name].to_numpy() for name in PLAN_COLUMNS}
    lengths, first_row = np.unique(at["length"], return_index=True)
    last_row = np.append(first_row[1:], len(plan))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            row = np.zeros(len(frame), dtype=np.int64)
            length, rank = frame["length"].to_numpy(), frame["_rank"].to_numpy()
            which = np.searchsorted(lengths, length)
            for k in np.unique(which):
                own = which == k
                ranks = at["first_rank"][first_row[k]:last_row[k]]
                row[own] = first_row[k] + np.searchsorted(ranks, rank[own], side="right") - 1
            i, per = rank - at["first_rank"][row], at["per_sequence"][row]
            yield frame.drop(columns="_rank").assign(
                sequence_id=at["first_sequence"][row] + i // per, offset=at["offset"][row] + i % per * length)

    return ranked.mapInPandas(place, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
                              + ", sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                   with_ids: bool = False) -> DataFrame:
    """Tokenise documents and pack them: one row per piece, with its sequence and place there.

    With ``with_ids`` the pieces carry their token ids.  These are stored once, as compressed columns, and only join the
    pieces when all places are known.
    """
    pieces = token_pieces(documents, tokenizer, capacity, end_id, with_ids)
    if not with_ids:
        return pack_pieces(cut_lineage(pieces), capacity)
    path = scratch_path(documents.sparkSession, "token-pieces")
    pieces.withColumn("_piece", F.monotonically_increasing_id()).write.parquet(path)
    stored = documents.sparkSession.read.parquet(path)
    return pack_pieces(stored.drop("ids"), capacity).join(stored.select("_piece", "ids"), "_piece").drop("_piece")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id and its ids, from pieces that carry theirs."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda p: p["ids"])).alias("ids"))
