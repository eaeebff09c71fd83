"""Quality rules kept as a ledger: what was measured of each document, and one bit for every rule that it fails.

Texts are read once.  Which rules count is a policy, applied to the stored bits, so a new policy or a question like
"what would we gain without this rule?" never reads a text again.  A rule's bit is its place in the rule book: add new
rules at the end, and old ledgers stay readable.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrierlake.llm.words import blocks, number_words, split_words

#: Rules by name; a document fails where the condition on its measurements holds.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "n_words > 0 and not word_chars between 3 * n_words and 10 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "few_letters": "10 * n_letter_words < 8 * n_words",
    "all_capitals": "2 * n_capital_words > n_words",
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letter_words", "n_capital_words")
BLOCK_BYTES = 4_000_000


@dataclass(frozen=True)
class Policy:
    """A version of the rules that decide: a document that fails any of them goes."""

    version: str
    rules: tuple[str, ...]

    def mask(self, rules: Mapping[str, str] = RULES) -> int:
        places = list(rules)
        return sum(1 << places.index(name) for name in self.rules)


BASE = Policy("base-1", ("few_words", "repeated_phrases"))
FULL = Policy("full-1", tuple(RULES))


def _repeated(row: np.ndarray, word: np.ndarray, distinct: int) -> np.ndarray:
    """Which words lie in a window of three words that the same text has at least twice."""
    inside = np.zeros(len(word), dtype=bool)
    if len(word) < 3:
        return inside
    pair, _ = number_words(pa.array((row[:-2] * distinct + word[:-2]) * distinct + word[1:-1]))
    window, _ = number_words(pa.array(pair * distinct + word[2:]))
    whole = row[:-2] == row[2:]
    often = np.bincount(window[whole], minlength=len(window))[window] > 1
    for i in range(3):
        inside[i:len(word) - 2 + i] |= often & whole
    return inside


def measure(texts: pa.Array) -> list[np.ndarray]:
    """The texts' measurements, in the order of ``MEASURES``."""
    words, counts = split_words(texts)
    row, size = np.repeat(np.arange(len(texts)), counts), len(texts)
    word, distinct = number_words(words)

    def total(of_distinct: pa.Array) -> np.ndarray:
        return np.bincount(row, of_distinct.to_numpy(zero_copy_only=False)[word].astype(np.int64), size)

    small, large = pc.utf8_lower(distinct), pc.utf8_upper(distinct)
    capital = pc.and_(pc.and_(pc.equal(distinct, large), pc.not_equal(distinct, small)), pc.greater(pc.utf8_length(distinct), 1))
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    line, of = lists.flatten(), np.repeat(np.arange(size), pc.list_value_length(lists).to_numpy())
    filled = pc.not_equal(pc.ascii_trim_whitespace(line), "").to_numpy(zero_copy_only=False)
    lines, _ = number_words(line)
    n_lines = np.bincount(of[filled], minlength=size)
    n_distinct = np.bincount(np.unique(lines[filled] * size + of[filled]) % max(size, 1), minlength=size)
    return [counts, total(pc.utf8_length(distinct)), pc.count_substring_regex(pc.fill_null(texts, ""), "[#*$%&|<>]").to_numpy(),
            n_lines, n_lines - n_distinct, np.bincount(row, _repeated(row, word, len(distinct)), size),
            total(pc.match_substring_regex(distinct, r"\p{L}")), total(capital)]


def rule_ledger(documents: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """One row per document: doc_id, ``MEASURES``, and ``failed``, whose bit i is set where rule i fails.

    Words stand between ASCII white space.  ``n_lines`` counts lines with a word, ``n_dup_lines`` those of them that are
    equal to an earlier one, and ``n_repeat_words`` the words in three-word windows that the text has at least twice.
    Null and empty texts have nothing to measure.  Rows with equal or no ids each get a row; other columns are ignored.
    """
    if len(rules) > 63:
        raise ValueError("a ledger holds at most 63 rules")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, BLOCK_BYTES):
            yield pa.record_batch([block["doc_id"], *(pa.array(m.astype(np.int64)) for m in measure(block["text"]))],
                                  ["doc_id", *MEASURES])

    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        measured, "doc_id long, " + ", ".join(f"{name} long" for name in MEASURES))
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, condition in enumerate(rules.values())]
    return found.withColumn("failed", reduce(Column.bitwiseOR, bits, F.lit(0).cast("long")))


def passes(policy: Policy, rules: Mapping[str, str] = RULES) -> Column:
    """Whether a document of the ledger fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask(rules))) == 0


def ablations(ledger: DataFrame, policy: Policy, rules: Mapping[str, str] = RULES) -> DataFrame:
    """What each rule of a policy does: policy, rule, n_failed, and n_regained, the documents that only this rule removes.

    Documents are first counted by their pattern of failed rules, so that only a few rows are left to compare.
    """
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask(rules))).alias("pattern")).agg(F.count("*").alias("n"))
    bits = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(Policy("", (name,)).mask(rules)).cast("long").alias("bit"))
                     for name in policy.rules))
    counted = patterns.select("pattern", "n", F.inline(bits)).groupBy("rule").agg(
        F.sum(F.when(F.col("pattern").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("pattern") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_regained"))
    return counted.select(F.lit(policy.version).alias("policy"), "rule", "n_failed", "n_regained")
