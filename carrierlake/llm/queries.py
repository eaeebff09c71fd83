"""The operators applied to whole tables: each function takes a session and the folder that holds the tables."""

from __future__ import annotations

import os
from functools import cache
from secrets import token_bytes

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierlake.llm import (
    backoff,
    decontamination,
    neighbours,
    packing,
    passages,
    quality,
    rules,
    sharding,
    simhash,
    surrogates,
    toxicity,
)

SHARDS = 16
#: Scores from here on count as label 1.
THRESHOLD = 0.3


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and slot among 16 shards, and its shard once there are 17."""
    placed = sharding.place_documents(_read(spark, folder, "documents"), sharding.even_tree(SHARDS),
                                      sharding.even_tree(SHARDS + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and its group of near duplicates."""
    return simhash.near_duplicates(_read(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document piece's place in training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_read(spark, folder, "documents"), tokenizer)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How far each document repeats passages of the benchmark, with a digest of the items concerned."""
    found = decontamination.contamination(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")


def fold(folds: int) -> Column:
    """The part of the documents, 0 to folds - 1, that an id belongs to."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def _scored(scores: DataFrame, folds: int, held_out: int) -> DataFrame:
    return scores.select("doc_id", (fold(folds) == held_out).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
                         *(c for c in scores.columns if c not in ("doc_id", "score")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of good quality, learnt from four fifths of the labelled ones."""
    return _scored(quality.score_quality(_read(spark, folder, "documents"), _read(spark, folder, "labels"),
                                         fold(5) != 0), 5, 0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic, learnt from three quarters of the labelled ones."""
    return _scored(toxicity.score_toxicity(_read(spark, folder, "documents"), _read(spark, folder, "labels"),
                                           fold(4) != 2), 4, 2)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors for every 20th vector."""
    return neighbours.nearest_neighbours(_read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that they repeat of others or of themselves, and what was removed."""
    return passages.remove_repeated_passages(_read(spark, folder, "documents"))


@cache
def surrogate_key() -> bytes:
    """The key of all surrogates, from the environment variable SURROGATE_KEY; without it, one drawn for this process."""
    return os.environ.get("SURROGATE_KEY", "").encode() or token_bytes(32)


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates for personal data, and where each one stands for an original."""
    done = surrogates.replace_personal_data(_read(spark, folder, "documents").select("doc_id", "text"), surrogate_key())
    return done.withColumnRenamed("_entities", "entities")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log10 probability by a language model learnt from six sevenths of the documents."""
    scores = backoff.score_documents(_read(spark, folder, "documents"), fold(7) != 2)
    return scores.select("doc_id", (fold(7) == 2).alias("held_out"), *scores.columns[1:])


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measurements and failed rules, and whether it stays by the full set of rules."""
    ledger = rules.rule_ledger(_read(spark, folder, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~rules.passes(rules.BASE)).alias("base_failed"), rules.passes(rules.FULL).alias("kept"),
                         "n_lines", "n_letter_words", "n_capital_words", "failed")
