"""Toxicity by the nearest labelled examples, by exact cosine of weighted TF-IDF vectors.

All words of a text are terms, and so are the first characters of each, so that inflected forms count together too.  A
term weighs more the surer labelled texts show it to be commoner in toxic text, but none weighs nothing: every document
with a word has neighbours among all examples of both classes.

The examples are held in an inverted index in blocks of similar ones.  For every common term a block knows the largest
weight that it has there, which bounds how similar any example of the block can be.  Blocks that can't hold one of the
nearest examples any more are skipped.  The index is built, and its votes calibrated, in a task of its own.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrierlake.llm.labelled import Calibration, examples
from carrierlake.llm.words import blocks, number_words, release_memory, split_words
from carrierlake.session import cut_lineage

#: Labelled documents of each class to learn from, and the longest text in bytes that may be one of them.
EXAMPLES, EXAMPLE_BYTES = 3000, 50_000
#: So many first characters of a word are a term of their own.
START_CHARS = 5
#: A term's weight is its log lift in toxic text, less so many standard errors, and at least ``LEAST``.
ERRORS, LEAST = 2.5, 0.1
NEIGHBOURS = 15
#: Terms with block maxima, examples in a block, and documents compared at a time.
COMMON, BLOCK, TOGETHER = 1024, 128, 128
#: Entries of the index that are read at a time.
ENTRIES = 500_000
#: A similarity's worth of doubt: neighbours that are hardly similar count little.
DOUBT = 0.1
BLOCK_BYTES = 1_000_000
#: Pieces in which the driver gets the model, one at a time; each is about 1 MB.
PIECES = 32
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Each term's text, its code and the code before it (-1 at a text's start), and the distinct terms by code.

    Terms are in lower case and without punctuation around them; a blank marks the starts of words.
    """
    words, counts = split_words(pc.utf8_lower(texts))
    code, distinct = number_words(pc.ascii_trim(words, characters=PUNCTUATION))
    start, starts = number_words(pc.binary_join_element_wise(pc.utf8_slice_codeunits(distinct, 0, START_CHARS), "", " "))
    row = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    first = np.diff(row, prepend=-1) != 0
    both = [code.astype(np.int32), (len(distinct) + start)[code].astype(np.int32)]
    before = np.concatenate([np.where(first, -1, np.roll(c, 1)) for c in both])
    filled = np.tile(pc.not_equal(distinct, "").to_numpy(zero_copy_only=False)[code], 2)
    return np.tile(row, 2)[filled], np.concatenate(both)[filled], before[filled], pa.concat_arrays([distinct, starts])


class Weights:
    """The weight of every term, learnt from labelled texts; terms that none of them has share the last weight."""

    def __init__(self, terms: pa.Array, weight: np.ndarray):
        self.terms, self.weight = terms, weight

    @classmethod
    def learn(cls, parts: list[tuple[pa.Array, np.ndarray]]) -> Weights:
        """Learn from texts and their labels, given in parts of which only the distinct terms and pairs are held."""
        terms, held, pairs, many = pa.array([], pa.string()), np.zeros(0, dtype=np.int64), [np.zeros(0, dtype=np.int64)], 0
        for texts, labels in parts:
            row, term, before, names = terms_of(texts)
            found = pc.index_in(names, terms)
            new = found.is_null().to_numpy(zero_copy_only=False)
            code = np.where(new, len(terms) + new.cumsum() - 1, pc.fill_null(found, 0).to_numpy())
            terms = pa.concat_arrays([terms, names.filter(pa.array(new))])
            own = np.unique(row.astype(np.int64) * len(names) + term) % max(len(names), 1)
            held = np.pad(held, (0, len(terms) - len(held))) + np.bincount(code[own], minlength=len(terms))
            before = np.where(before < 0, -1, code[before]) if len(before) else before
            pairs.append(np.unique((labels[row] << 62) + (code[term] << 31) + before + 1))
            many += len(texts)
        # A term counts once for each different term before it, so that a passage copied into many examples counts once.
        size = len(terms)
        counts = np.zeros(2 * size, dtype=np.int64)
        for some in range(16):  # a sixteenth of the terms at a time, to spare memory
            seen = np.unique(np.concatenate([p[(p >> 31 & 15) == some] for p in pairs]))
            counts += np.bincount((seen >> 62) * size + (seen >> 31 & 2 ** 31 - 1), minlength=2 * size)
        other, toxic = counts.reshape(2, size)
        lift = np.log((toxic + 0.5) / (other + 0.5)) - np.log((toxic.sum() + 1) / (other.sum() + 1))
        error = np.sqrt(1 / (toxic + 1) + 1 / (other + 1))
        rarity = np.log((1 + many) / (1 + np.append(held, 0))) + 1
        return cls(terms, rarity * np.append(np.maximum(lift - ERRORS * error, 0) + LEAST, LEAST))

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and weight of each entry of the texts' vectors of length 1; unknown terms only add to the length."""
        row, term, _, names = terms_of(texts)
        size = max(len(names), 1)
        keys, counts = np.unique(row.astype(np.int64) * size + term, return_counts=True)
        row = keys // size
        known = pc.index_in(self.terms, names)  # looks up the many in the few, since the few are put into a hash table each time
        place = np.full(size, len(self.terms))
        place[known.drop_null().to_numpy()] = np.flatnonzero(known.is_valid().to_numpy(zero_copy_only=False))
        term = place[keys % size]
        weight = (1 + np.log(counts)) * self.weight[term]
        weight /= np.sqrt(np.bincount(row, weight ** 2))[row]
        known = term < len(self.terms)
        return row[known], term[known], weight[known]


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All places of runs that begin at ``start`` and have ``count`` places."""
    return np.repeat(start - count.cumsum() + count, count) + np.arange(count.sum())


class Index:
    """Inverted index of labelled vectors of length 1, in blocks that know their largest weight of each common term."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, row: np.ndarray, weight: np.ndarray, start: np.ndarray):
        """``row`` and ``weight`` are the entries by term; those of term t begin at ``start[t]``."""
        self.ids, self.labels, self.row, self.weight, self.start = ids, labels, row, weight, start
        self.by_id = np.argsort(ids, kind="stable")
        self.blocks = max(-(-len(ids) // BLOCK), 1)
        often = np.diff(start)
        common = np.argsort(-often, kind="stable")[:COMMON]
        self.held = np.full(len(often), -1)
        self.held[common] = np.arange(len(common))
        at = _ranges(start[common], often[common])
        block, place = np.divmod(row[at], BLOCK)
        self.common = np.zeros((self.blocks, len(common), BLOCK), dtype=np.float32)
        self.common[block, np.repeat(np.arange(len(common)), often[common]), place] = weight[at]
        self.most = self.common.max(2).T.copy()

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, row: np.ndarray, term: np.ndarray, weight: np.ndarray) -> Index:
        """Examples of one label whose texts share their commonest term, and so mostly the language, get into the same blocks."""
        often, kind = np.bincount(term), np.full(len(ids), -1)
        order = np.lexsort((often[term], row))
        kind[row[order]] = term[order]
        place = np.lexsort((ids, kind, labels))
        by_term = np.argsort(term, kind="stable")
        return cls(ids[place], labels[place], np.argsort(place)[row[by_term]].astype(np.int32), weight[by_term].astype(np.float32),
                   np.append(0, often.cumsum()))

    def nearest(self, row: np.ndarray, term: np.ndarray, weight: np.ndarray, own: np.ndarray, many: int) -> tuple[np.ndarray, ...]:
        """The ``many`` most similar examples of each vector: vector, example's place, similarity (above 0), nearest first.

        ``own`` has for each vector the id of the example that doesn't count for it.  Ties go to the smaller id.  The
        last result is the share of blocks that were compared.
        """
        size = len(own)
        held = self.held[term]
        dense = np.zeros((size, len(self.most)), dtype=np.float32)
        dense[row[held >= 0], held[held >= 0]] = weight[held >= 0]
        scores = self._rare_similarity(row[held < 0], term[held < 0], weight[held < 0], size)
        bound = dense @ self.most + scores.max(2) + 1e-5
        flat, done = scores.reshape(size, -1), np.zeros(bound.shape, dtype=bool)
        same = self.by_id[np.searchsorted(self.ids, own, sorter=self.by_id).clip(max=len(self.ids) - 1)] if len(self.ids) else own[:0]
        excluded = np.flatnonzero(self.ids[same] == own[:len(same)])

        def compare(wanted: np.ndarray) -> None:
            for block in np.flatnonzero(wanted.any(0)):
                rows = np.flatnonzero(wanted[:, block])
                scores[rows, block] += dense[rows] @ self.common[block]
            done[wanted] = True
            flat[excluded, same[excluded]] = 0

        # The most promising blocks tell how similar an example must be to count; only blocks that may hold such ones follow.
        first = min(max(2, -(-many // BLOCK)), self.blocks)
        promising = np.argpartition(bound, -first, 1)[:, -first:]
        wanted = np.zeros(bound.shape, dtype=bool)
        np.put_along_axis(wanted, promising, True, 1)
        compare(wanted)
        known = np.take_along_axis(scores, promising[:, :, None], 1).reshape(size, -1)
        least = np.partition(known, -many, 1)[:, [-many]].round(6)
        compare((bound >= least) & ~done)
        scores[~done] = 0
        least = np.partition(flat, -many, 1)[:, [-many]].round(6)
        vector, place = np.nonzero(flat > np.maximum(least - 1e-6, 0))
        near = flat[vector, place].round(6)
        order = np.lexsort((self.ids[place], -near, vector))
        order = order[near[order] > 0]
        vector, place, near = vector[order], place[order], near[order]
        first = np.arange(len(vector)) - np.searchsorted(vector, vector) < many
        return vector[first], place[first], near[first], done.mean()

    def _rare_similarity(self, row: np.ndarray, term: np.ndarray, weight: np.ndarray, size: int) -> np.ndarray:
        """What terms without block maxima add to each example's similarity; one vector at a time, whose sums stay in the cache."""
        scores = np.zeros((size, self.blocks * BLOCK), dtype=np.float32)
        start, count = self.start[term], self.start[term + 1] - self.start[term]
        ends = np.flatnonzero(np.diff(row) | np.diff(count.cumsum() // ENTRIES)) + 1
        for a, b in pairwise([0, *ends.tolist(), len(row)] if len(row) else []):
            at = _ranges(start[a:b], count[a:b])
            scores[row[a]] += np.bincount(self.row[at], np.repeat(weight[a:b], count[a:b]) * self.weight[at], minlength=scores.shape[1])
        return scores.reshape(size, self.blocks, BLOCK)


def votes(weights: Weights, index: Index, ids: pa.Array, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each text's vote by its neighbours, weighted by similarity, and the neighbours' ids."""
    ids = pc.fill_null(ids, -1).to_numpy(zero_copy_only=False)
    row, term, weight = weights.vectors(texts)
    found = []
    for first in range(0, len(ids), TOGETHER):
        a, b = np.searchsorted(row, (first, first + TOGETHER))
        vector, place, near, _ = index.nearest(row[a:b] - first, term[a:b], weight[a:b], ids[first:first + TOGETHER], NEIGHBOURS)
        found.append((vector + first, place, near))
    vector, place, near = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.empty(0, dtype=np.int64),) * 3
    toxic, all_of_them = (np.bincount(vector, w, len(ids)) for w in (near * index.labels[place], near))
    ends = np.searchsorted(vector, np.arange(len(ids) + 1)).astype(np.int32)
    return toxic / (all_of_them + DOUBT), pa.ListArray.from_arrays(pa.array(ends), pa.array(index.ids[place].astype(np.int64)))


def fit(examples: pa.Table) -> bytes:
    """The weights, the index and the calibration learnt from id, text, label and weight of examples, as plain arrays."""
    examples = examples.sort_by("example_id").combine_chunks()
    ids, texts, labels, stands_for = (pa.concat_arrays(examples[c].chunks) if len(examples) else pa.array([], examples[c].type)
                                      for c in ("example_id", "text", "label", "weight"))
    classes = labels.to_numpy().astype(np.int64)
    parts = list(blocks([pa.record_batch([ids, texts], ["doc_id", "text"])], BLOCK_BYTES))
    starts = np.append(0, np.cumsum([len(part) for part in parts], dtype=np.int64))
    weights = Weights.learn([(part["text"], classes[start:start + len(part)]) for start, part in zip(starts, parts)])
    release_memory()
    vectors = [((row + start).astype(np.int32), term.astype(np.int32), weight.astype(np.float32)) for start, part in zip(starts, parts)
               for row, term, weight in [weights.vectors(part["text"])]]
    empty = (np.empty(0, dtype=np.int32), np.empty(0, dtype=np.int32), np.empty(0, dtype=np.float32))
    index = Index.build(ids.to_numpy(), classes, *(np.concatenate(c) for c in zip(empty, *vectors, strict=True)))
    del vectors
    release_memory()
    vote = np.concatenate([empty[2], *(votes(weights, index, part["doc_id"], part["text"])[0] for part in parts)])
    calibrated = Calibration(vote, classes, stands_for.to_numpy())
    return pickle.dumps((weights.terms, weights.weight, (index.ids, index.labels, index.row, index.weight, index.start), vars(calibrated)))


def learn_toxicity(documents: DataFrame, labels: DataFrame, learn: Column, label: str = "toxic") -> DataFrame:
    """The model for ``score_toxicity``, fitted in one task to a bounded sample: its ``PIECES``, each in its own partition.

    At most ``EXAMPLES`` labelled documents of each class count for which ``learn`` (a condition on doc_id) holds; those
    with a text of more than ``EXAMPLE_BYTES`` are left out.  Of rows that share an id the smallest text counts.
    """
    chosen = cut_lineage(examples(labels, label, learn, EXAMPLES))
    held = documents.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= EXAMPLE_BYTES).join(
        F.broadcast(chosen), F.col("doc_id") == F.col("example_id")).groupBy(chosen["example_id"]).agg(
        F.min(documents["text"]).alias("text"), F.first(chosen["label"]).alias("label"),
        F.first(chosen["weight"]).cast("double").alias("weight"))

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            model = fit(pa.Table.from_batches(held))
            held.clear()
            release_memory()
            size = -(-len(model) // PIECES)
            for number in range(PIECES):
                piece = model[number * size:(number + 1) * size]
                yield pa.record_batch([pa.array([number], pa.int32()), pa.array([piece], pa.binary())], ["number", "piece"])

    return held.repartition(1).mapInArrow(fitted, "number int, piece binary").repartition(PIECES)


class _Packed:
    """A pickled object that is unpacked only in the workers that read it."""

    def __init__(self, pickled: bytes):
        self.pickled = pickled

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def _shared(pieces: DataFrame) -> Broadcast:
    """The model as arrays that a worker holds once for all its tasks; its size depends on ``EXAMPLES`` alone."""
    model = b"".join(piece for _, piece in sorted(map(tuple, pieces.toLocalIterator())))
    return pieces.sparkSession.sparkContext.broadcast(_Packed(model or fit(pa.table({
        "example_id": pa.array([], pa.int64()), "text": pa.array([], pa.string()), "label": pa.array([], pa.int32()),
        "weight": pa.array([], pa.float64())}))))


def _scorer(model: Broadcast):
    """A function from ids and texts to scores and nearest examples."""
    terms, weight, index, curve = model.value
    weights, index, calibrated = Weights(terms, weight), Index(*index), Calibration.__new__(Calibration)
    vars(calibrated).update(curve)

    def score(ids: pa.Array, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        vote, evidence = votes(weights, index, ids, texts)
        return calibrated(vote), evidence
    return score


def score_toxicity(documents: DataFrame, labels: DataFrame, learn: Column, label: str = "toxic") -> DataFrame:
    """One row per document: doc_id, score (the probability of label 1), and the examples that speak for it.

    A document isn't its own neighbour.  Null and empty texts get the score of no evidence.  Rows that share an id are
    scored one by one, and other columns are ignored.
    """
    model = _shared(learn_toxicity(documents, labels, learn, label))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(model)
        for block in blocks(batches, BLOCK_BYTES):
            scores, evidence = scorer(block["doc_id"], block["text"])
            yield pa.record_batch([block["doc_id"], pa.array(scores), evidence], ["doc_id", "score", "nearest_examples"])
            release_memory()

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double, nearest_examples array<long>")


def remove_toxic(documents: DataFrame, labels: DataFrame, learn: Column, threshold: float = 0.3) -> DataFrame:
    """The documents with a score below ``threshold``, unchanged; each row is judged by its own text, whatever its id."""
    model = _shared(learn_toxicity(documents, labels, learn))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(model)
        for block in blocks(batches, BLOCK_BYTES):
            yield block.filter(pa.array(scorer(pc.cast(block["doc_id"], pa.int64()), block["text"])[0] < threshold))
            release_memory()

    return documents.mapInArrow(keep, documents.schema)
