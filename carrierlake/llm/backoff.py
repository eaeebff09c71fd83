"""A Katz backoff language model of word pairs, learnt from documents and applied to them.

Probability of a word w after a word h, with training counts c, N tokens and V different ones:

* seen pair: discount(c(h w)) * c(h w) / (c(h) + KEPT_BACK), with Good-Turing discounts for small counts
* other pair: backoff(h) * (c(w) + 1) / (N + V + 1), where backoff(h) makes the sum over all words exactly 1

Neither the vocabulary nor the pairs fit into one task, so documents are handled in blocks.  A block sends its distinct
words and its distinct pairs to buckets, each by a hash of its own, so that the pairs of a very common word are spread
over all buckets.  A bucket sums the counts of all blocks and answers each block.  The backoff weights, sums over all
words after h, are put together the same way by the hash of h.  The tables in between are written to the shared
checkpoint folder, partitioned by block or bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrierlake.llm.words import blocks, number_words, split_words
from carrierlake.session import scratch_path

#: Bytes of text handled at once in a task.
BLOCK_BYTES = 8_000_000
#: Bytes of token codes that the pairs of one bucket come from, on average.
BUCKET_BYTES = 8_000_000
#: Pairs seen up to so many times are discounted.
DISCOUNTED = 5
#: A part of a count that every context keeps for unseen words, even if all its pairs are frequent.
KEPT_BACK = 0.1
#: Stands for the end of a text, which is also what the first word follows.
END = np.uint64(0x9E3779B97F4A7C15)

BLOCK_COLUMNS = "block long, doc_ids array<long>, learn binary, tokens binary, codes binary, words binary"


def _long(values: bytes) -> np.ndarray:
    return np.frombuffer(values, dtype=np.int64)


def _short(values: bytes) -> np.ndarray:
    return np.frombuffer(values, dtype=np.int32)


def _hashes(values: bytes) -> np.ndarray:
    return np.frombuffer(values, dtype=np.uint64)


def _in_buckets(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that puts hashes into buckets, each one's place in it, and where the buckets begin."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    place = np.empty(len(order), dtype=np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    return order, place, np.searchsorted(bucket[order], np.arange(buckets + 1))


def _slices(values: np.ndarray, sizes: pd.Series) -> list[bytes]:
    """The values cut into runs of the given sizes."""
    ends = sizes.cumsum().tolist()
    return [values[a:b].tobytes() for a, b in zip([0, *ends], ends, strict=False)]


def encode(documents: DataFrame) -> DataFrame:
    """Blocks of documents (doc_id, text, learn) as numbers: codes of their tokens, and the codes' word hashes."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for count, block in enumerate(blocks(batches, BLOCK_BYTES)):
            words, counts = split_words(pc.ascii_lower(block["text"]))
            codes, vocabulary = number_words(words)
            codes = np.insert(codes, counts.cumsum(), len(vocabulary)).astype(np.int32)
            hashes = pd.util.hash_array(np.array(vocabulary.to_pylist(), dtype=object), categorize=False)
            learn = pc.fill_null(block["learn"], False).to_numpy(zero_copy_only=False)
            row = [(TaskContext.get().partitionId() << 32) + count, block["doc_id"].to_pylist(), learn.tobytes(),
                   (counts + 1).tobytes(), codes.tobytes(), np.append(hashes, END).tobytes()]
            yield pa.record_batch([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

    names = ["block", "doc_ids", "learn", "tokens", "codes", "words"]
    types = [pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 4]
    return documents.mapInArrow(each, BLOCK_COLUMNS)


class Pairs:
    """The distinct words and pairs of a block, each ordered by bucket, and their counts in training texts."""

    def __init__(self, block: pd.Series, buckets: int):
        words, self.tokens = _hashes(block["words"]), _long(block["tokens"])
        order, place, self.word_cuts = _in_buckets(words, buckets)
        self.words, size = words[order], len(words)
        self.second = place[_short(block["codes"])]
        self.first = np.append(place[-1:], self.second[:-1])  # after an end comes the next text
        learnt = np.repeat(np.frombuffer(block["learn"], dtype=bool), self.tokens)
        self.word_count = np.bincount(self.second[learnt], minlength=size).astype(np.int32)
        keys, pair = np.unique(self.second * np.int64(size) + self.first, return_inverse=True)
        second, first = keys // size, keys % size
        mixed = (self.words[first] ^ (self.words[first] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + self.words[second]
        mixed ^= mixed >> np.uint64(32)
        order, place, self.pair_cuts = _in_buckets(mixed, buckets)
        self.pairs, self.pair_first, self.pair_second = mixed[order], first[order], second[order]
        self.pair = place[pair]
        self.pair_count = np.bincount(self.pair[learnt], minlength=len(keys)).astype(np.int32)


def ask_for_counts(encoded: DataFrame, buckets: int) -> DataFrame:
    """Each block's message to each bucket: the hashes and training counts of words and of pairs."""
    def each(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, block in frame.iterrows():
                p = Pairs(block, buckets)
                yield pd.DataFrame([
                    (b, block["block"], p.words[w:w2].tobytes(), p.word_count[w:w2].tobytes(), p.pairs[a:a2].tobytes(),
                     p.pair_count[a:a2].tobytes())
                    for b, (w, w2, a, a2) in enumerate(zip(p.word_cuts, p.word_cuts[1:], p.pair_cuts, p.pair_cuts[1:],
                                                           strict=False)) if w < w2 or a < a2],
                    columns=["bucket", "block", "words", "word_counts", "pairs", "pair_counts"])

    return encoded.mapInPandas(
        each, "bucket int, block long, words binary, word_counts binary, pairs binary, pair_counts binary")


def answer_counts(messages: pd.DataFrame) -> pd.DataFrame:
    """Total counts of one bucket's words and pairs, for each block in the order it asked.

    A pair's total is negative in one of the blocks that have it, so that sums over all pairs can count it once.
    """
    def totals(kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        _, first, which = np.unique(_hashes(b"".join(messages[f"{kind}s"])), return_index=True, return_inverse=True)
        total = np.bincount(which, weights=_short(b"".join(messages[f"{kind}_counts"]))).astype(np.int64)
        return total, first, total[which]

    messages = messages.sort_values("block")
    words, _, in_words = totals("word")
    pairs, first, in_pairs = totals("pair")
    in_pairs[first] *= -1
    often = np.bincount(np.minimum(pairs, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2]
    return pd.DataFrame({
        "bucket": messages["bucket"], "block": messages["block"],
        "in_words": _slices(in_words, messages["words"].str.len() // 8),
        "in_pairs": _slices(in_pairs, messages["pairs"].str.len() // 8),
        "tokens": int(words.sum()), "distinct": int((words > 0).sum()), "often": [often.tolist()] * len(messages)})


def good_turing(often: list[int]) -> np.ndarray:
    """Discount factors for counts 0, 1, ..., DISCOUNTED and more, from how many pairs occur 1, 2, ... times.

    Where the numbers give no factor between 0 and 1, half a count is taken off.
    """
    factors = np.ones(DISCOUNTED + 2)
    n = np.array([0, *often], dtype=np.float64)
    rest = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        factor = ((r + 1) * n[r + 1] / n[r] / r - rest) / (1 - rest) if n[r] and rest != 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return factors


def score_documents(documents: DataFrame, learn: Column) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score and score (log10 of the text's probability).

    Texts are split at ASCII white space, with A-Z in lower case, and each ends with one more token; a null text is
    empty.  The model learns from the documents where ``learn`` holds (null: it doesn't).  ``base_score`` is the text's
    log10 probability by single words, (c(w) + 1) / (N + V + 1).  Other columns are ignored.
    """
    spark = documents.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        table.write.option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", learn.alias("learn"))
    encoded = stored(encode(rows), "encoded-text")
    size = encoded.agg(F.sum(F.octet_length("codes"))).first()[0] or 0
    buckets = int(size) // BUCKET_BYTES + 1
    counts = stored(ask_for_counts(encoded, buckets).groupBy("bucket").applyInPandas(
        answer_counts, "bucket int, block long, in_words binary, in_pairs binary, tokens long, distinct long, "
        "often array<long>"), "pair-counts")
    # One row per bucket, added up.
    per_bucket = counts.groupBy("bucket").agg(*(F.first(c).alias(c) for c in ("tokens", "distinct", "often")))
    sums = per_bucket.agg(F.sum("tokens"), F.sum("distinct"), *(F.sum(F.col("often")[i]) for i in range(DISCOUNTED + 1))).first()
    tokens, distinct, *often = (int(v or 0) for v in sums)
    mass, factors = tokens + distinct + 1, good_turing(often)

    def known_part(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        """What can be told before the backoff weights are known, and this block's share of them."""
        row, answers = block.iloc[0], answers.sort_values("bucket")
        p = Pairs(row, buckets)
        in_words, in_pairs = _long(b"".join(answers["in_words"])), _long(b"".join(answers["in_pairs"]))
        text = np.repeat(np.arange(len(p.tokens), dtype=np.int32), p.tokens)
        single = np.log10((in_words + 1) / mass)
        total = np.abs(in_pairs)
        held = factors[np.minimum(total, DISCOUNTED + 1)] * total
        seen = np.log10(np.where(total > 0, held, 1) / (in_words[p.pair_first] + KEPT_BACK))
        by_pair = np.where(total > 0, seen, single[p.pair_second])
        own = in_pairs < 0
        taken = np.bincount(p.pair_first[own], weights=held[own], minlength=len(in_words))
        covered = np.bincount(p.pair_first[own], weights=in_words[p.pair_second[own]] + 1, minlength=len(in_words))
        open_ = (total == 0)[p.pair] & (in_words[p.first] > 0)
        return pd.DataFrame([{
            "block": row["block"], "doc_ids": row["doc_ids"], "tokens": row["tokens"],
            "known": np.bincount(text, weights=in_words[p.second] > 0, minlength=len(p.tokens)).astype(np.int64).tobytes(),
            "base": np.bincount(text, weights=single[p.second], minlength=len(p.tokens)).tobytes(),
            "score": np.bincount(text, weights=by_pair[p.pair], minlength=len(p.tokens)).tobytes(),
            "open_text": text[open_].tobytes(), "open_word": p.first[open_].tobytes(),
            "cuts": p.word_cuts.tolist(), "words": p.words.tobytes(), "in_words": in_words.tobytes(),
            "taken": taken.tobytes(), "covered": covered.tobytes()}])

    partly = stored(encoded.groupBy("block").cogroup(counts.groupBy("block")).applyInPandas(
        known_part, "block long, doc_ids array<long>, tokens binary, known binary, base binary, score binary, "
        "open_text binary, open_word binary, cuts array<long>, words binary, in_words binary, taken binary, "
        "covered binary"), "partly-scored")

    def ask_for_weights(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, row in frame.iterrows():
                cuts = [8 * int(c) for c in row["cuts"]]
                yield pd.DataFrame([(b, row["block"], *(row[c][a:z] for c in asked))
                                    for b, (a, z) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < z],
                                   columns=["bucket", "block", *asked])

    def answer_weights(messages: pd.DataFrame) -> pd.DataFrame:
        _, first, word = np.unique(_hashes(b"".join(messages["words"])), return_index=True, return_inverse=True)
        taken, covered = (np.bincount(word, weights=np.frombuffer(b"".join(messages[c]))) for c in ("taken", "covered"))
        left = 1 - taken / (_long(b"".join(messages["in_words"]))[first] + KEPT_BACK)
        weight = np.log10(left * mass / (mass - covered))[word]
        return messages[["bucket", "block"]].assign(weights=_slices(weight, messages["words"].str.len() // 8))

    asked = ["words", "in_words", "taken", "covered"]
    weights = partly.select("block", "cuts", *asked).mapInPandas(
        ask_for_weights, "bucket int, block long, words binary, in_words binary, taken binary, covered binary").groupBy(
        "bucket").applyInPandas(answer_weights, "bucket int, block long, weights binary")

    def whole(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        weight = np.frombuffer(b"".join(answers.sort_values("bucket")["weights"]))
        base = np.frombuffer(row["base"])
        return pd.DataFrame({
            "doc_id": pd.array(row["doc_ids"], dtype="Int64") if None not in list(row["doc_ids"]) else list(row["doc_ids"]),
            "n_tokens": _long(row["tokens"]), "n_known": _long(row["known"]), "train_tokens": tokens, "base_score": base,
            "score": np.frombuffer(row["score"]) + np.bincount(
                _short(row["open_text"]), weights=weight[_short(row["open_word"])], minlength=len(base))})

    needed = partly.select("block", "doc_ids", "tokens", "known", "base", "score", "open_text", "open_word")
    return needed.groupBy("block").cogroup(weights.groupBy("block")).applyInPandas(
        whole, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
