"""Nearest vectors by learned partitions.

On a bounded sample, the graph of nearest neighbours is cut into parts of equal size with few links between them, and a
small classifier learns which part a vector belongs to.  Every vector of the table is then kept under its most probable
part, and a query looks through as many of its most probable parts as the sample shows to be needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrierlake.session import cut_lineage

#: Distinct vectors to learn from: four fifths for the parts, the rest to find how many parts a query needs.
SAMPLE = 7500
PARTS = 16
#: Share of the true neighbours that the parts searched must hold on the sample.
RECALL = 0.96
LINKS = 10
#: Vectors and queries that meet in one task at once.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 10_000
#: Rows of a vector that occurs very often are thinned out in so many groups first.
SALTS = 1024


def balanced_parts(graph: np.ndarray, vectors: np.ndarray, parts: int, sweeps: int = 12) -> np.ndarray:
    """Cut a graph (each vertex's neighbours) into parts of nearly equal size that few links leave.

    Starts from repeated halving along the direction in which the vectors vary most; then vertices move to the part
    that most of their neighbours are in, while it has room.
    """
    part = np.zeros(len(vectors), dtype=np.int64)
    halves = 1
    while halves < parts:
        for p in range(halves):
            own = np.flatnonzero(part == p)
            if len(own) > 1:
                centred = vectors[own] - vectors[own].mean(axis=0)
                along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
                part[own[np.argsort(along, kind="stable")[len(own) // 2:]]] += halves
        halves *= 2
    sizes = np.bincount(part, minlength=halves)
    room = int(np.ceil(1.1 * len(vectors) / halves))
    for _ in range(sweeps):
        moved = 0
        for v in range(len(vectors)):
            near = np.bincount(part[graph[v]], minlength=halves)
            to = int(np.argmax(np.where(sizes < room, near, -1)))
            if near[to] > near[part[v]]:
                sizes[part[v]] -= 1
                sizes[to] += 1
                part[v], moved = to, moved + 1
        if not moved:
            break
    return part


def most_alike(vectors: np.ndarray, others: np.ndarray, many: int, rows: int = 200) -> np.ndarray:
    """For each vector the places of the ``many`` others with the largest inner products, a few rows at a time."""
    return np.concatenate([np.argsort(-(vectors[i:i + rows] @ others.T), axis=1)[:, :many]
                           for i in range(0, len(vectors), rows)])


class Router:
    """A softmax classifier from vectors to parts, and how many parts a query has to look through."""

    def __init__(self, vectors: np.ndarray, parts: int, recall: float, many: int, steps: int = 300):
        trained, tested = np.split(vectors, [-(-len(vectors) * 4 // 5)])
        self.weights, self.probes = np.zeros((vectors.shape[1] + 1, parts)), parts
        if len(trained) < parts * LINKS:
            return  # few vectors: all parts are searched
        graph = most_alike(trained, trained, LINKS + 1)[:, 1:]  # the first is the vector itself
        part = balanced_parts(graph, trained, parts)
        # A vector's target is where it and its neighbours are.
        target = np.eye(parts)[part] + np.eye(parts)[part[graph]].sum(axis=1)
        target /= target.sum(axis=1, keepdims=True)
        x = np.column_stack([trained, np.ones(len(trained))])
        speed = 0.4 * len(x) / np.linalg.norm(x, 2) ** 2
        pace = self.weights.copy()
        for _ in range(steps):
            pace = 0.9 * pace + speed * x.T @ (target - self.likely(trained)) / len(x)
            self.weights = self.weights + pace
        if len(tested):
            kept, order = self.likely(trained).argmax(axis=1), np.argsort(-self.likely(tested), axis=1)
            true = most_alike(tested, trained, many)
            rank = np.argsort(order, axis=1)[np.arange(len(tested))[:, None], kept[true]]
            found = np.bincount(rank.ravel(), minlength=parts).cumsum() / rank.size
            self.probes = int(np.searchsorted(found, recall)) + 1

    def likely(self, vectors: np.ndarray) -> np.ndarray:
        score = np.column_stack([vectors, np.ones(len(vectors))]) @ self.weights
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)


def usable(vectors: DataFrame, dimensions: int | None = None) -> DataFrame:
    """vec_id and embedding (doubles) of the vectors that can be compared: finite, not zero, all of one length."""
    v = F.col("embedding")
    good = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), v.cast("array<double>").alias("embedding")).where(
        v.isNotNull() & F.col("vec_id").isNotNull() & F.exists(v, lambda x: x != 0)
        & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    if dimensions is None:
        usual = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
        dimensions = usual["n"] if usual else 0
    return good.where(F.size("embedding") == dimensions)


def nearest_neighbours(vectors: DataFrame, query: Column, many: int = 20, parts: int = PARTS) -> DataFrame:
    """The ``many`` nearest other rows for each row where ``query`` holds: query_id, rank, vec_id, score.

    Nearest is the largest inner product; ties go to the smaller id.  Null, zero, non-finite and odd-sized vectors take
    no part.  Equal vectors are compared once, under their smallest ids: of each, more than ``many`` are never needed.
    ``parts`` is a power of two.
    """
    rows = cut_lineage(usable(vectors))

    def smallest(ids: Column) -> Column:
        return F.slice(F.array_sort(ids), 1, many + 1)

    salted = rows.groupBy("embedding", F.pmod(F.xxhash64("vec_id"), F.lit(SALTS)).alias("salt")).agg(
        smallest(F.collect_list("vec_id")).alias("ids"))
    distinct = cut_lineage(salted.groupBy("embedding").agg(smallest(F.flatten(F.collect_list("ids"))).alias("ids")))
    sample = distinct.orderBy(F.xxhash64("embedding")).limit(SAMPLE).select("embedding").toPandas()
    router = Router(np.array(sample["embedding"].tolist() or [[0.0]]), parts, RECALL, many)

    def routed(table: DataFrame, columns: str, probes: int) -> DataFrame:
        def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if len(frame):
                    likely = router.likely(np.array(frame["embedding"].tolist()))
                    yield frame.assign(parts=list(np.argsort(-likely, axis=1, kind="stable")[:, :probes]))
        return table.mapInPandas(route, f"{columns}, embedding array<double>, parts array<long>")

    def numbers(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    def block(key: str, count: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(count))

    asked = rows.where(query)
    vector_blocks = distinct.count() // (parts * BLOCK_VECTORS) + 1
    query_blocks = asked.count() // BLOCK_QUERIES + 1
    kept = routed(distinct.select("ids", "embedding"), "ids array<long>", 1).select(
        "ids", "embedding", F.col("parts")[0].alias("part"), block("embedding", vector_blocks).alias("vectors"),
        numbers(query_blocks).alias("queries"))
    looking = routed(asked, "vec_id long", router.probes).select(
        "vec_id", "embedding", F.explode("parts").alias("part"), block("vec_id", query_blocks).alias("queries")).select(
        "*", numbers(vector_blocks).alias("vectors"))

    def search(queries: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(held):
            matrix, ids = np.array(held["embedding"].tolist()), held["ids"].tolist()
            for start in range(0, len(queries), 500):
                some = queries.iloc[start:start + 500]
                scores = np.array(some["embedding"].tolist()) @ matrix.T
                top = min(many + 1, len(ids))
                least = np.partition(scores, -top, axis=1)[:, -top]
                for own, row, bound in zip(some["vec_id"], scores, least, strict=True):
                    # All vectors that tie with the last one count, since one of them may have the smallest id.
                    found = sorted((-row[p], i) for p in np.flatnonzero(row >= bound) for i in ids[p] if i != own)[:many]
                    out += [(own, i, -score) for score, i in found]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    keys = ["part", "vectors", "queries"]
    found = looking.groupBy(*keys).cogroup(kept.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= many).select(
        "query_id", "rank", "vec_id", "score")
