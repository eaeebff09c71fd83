"""Removal of benchmark passages from training documents, with DataFrame functions only.

A window is 13 consecutive words of a benchmark item, or the whole item if it has fewer.  Any window that occurs in a
document covers one of the short word runs that start at every 7th word there (for a window of n words, (n + 1) // 2).
Only these runs are looked up in a hash table of the benchmark's runs; around each run found, the words on both sides
are compared with the item's, which verifies the match and tells how far it reaches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
#: The benchmark's table of word runs is broadcast up to so many rows, and joined by a shuffle beyond.
BROADCAST_ROWS = 500_000

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SEPARATORS = "".join(map(chr, [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case; a null text has none."""
    plain = F.translate(F.coalesce(text, F.lit("")), _CAPITALS + _SEPARATORS, _SMALL + " " * len(_SEPARATORS))
    return F.array_remove(F.split(plain, " "), "")


def _run(tokens: Column, at: Column, window: int) -> Column:
    """The run of words at the 0-based place ``at``, its hash, and outwards the words that a window could cover."""
    size, around = (window + 1) // 2, window // 2
    run = [F.get(tokens, at + i) for i in range(size)]  # slice() in a lambda function would copy all tokens each time
    return F.struct(
        F.lit(window).alias("window"), at.alias("at"), F.xxhash64(*run).alias("key"), F.array(*run).alias("run"),
        F.array(*(F.get(tokens, at - i) for i in range(1, around + 1))).cast("array<string>").alias("before"),
        F.array(*(F.get(tokens, at + size + i) for i in range(around))).cast("array<string>").alias("after"))


def _runs(tokens: Column, window: int, step: int) -> Column:
    """All runs for windows of this length that start at a multiple of ``step``."""
    last = F.size(tokens) - (window + 1) // 2
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(step)),
                                         lambda at: _run(tokens, at, window))).otherwise(F.array())


def _common(a: Column, b: Column, limit: int) -> Column:
    """How many words the two arrays have in common from their start."""
    return F.aggregate(F.sequence(F.lit(0), F.lit(limit - 1)), F.lit(0), lambda n, i: F.when(
        (n == i) & (F.get(a, i) == F.get(b, i)), i + 1).otherwise(n)) if limit else F.lit(0)


def benchmark_runs(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The word runs of all items, once for each distinct sequence of words, with the items' ids."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("tokens"))
    texts = items.where(F.size("tokens") > 0).groupBy("tokens").agg(F.collect_set("item").alias("items"))
    lengths = [r[0] for r in texts.select(F.least(F.size("tokens"), F.lit(window))).distinct().collect()]
    runs = F.concat(*(F.when(F.least(F.size("tokens"), F.lit(window)) == n, _runs(F.col("tokens"), n, 1))
                      .otherwise(F.array()) for n in sorted(lengths) or [window]))
    return texts.select("items", F.explode(runs).alias("r")).select(
        "items", *(F.col(f"r.{c}").alias(f"_{c}") for c in ("window", "key", "run", "before", "after")))


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, item_ids and contaminated.

    ``n_hit`` counts the document's words inside any occurrence of any window, ``item_ids`` (strings, sorted) names the
    items with windows that occur.  A document is contaminated if at least one word in twenty is hit.  Null and empty
    texts and items have no words and match nothing; items with equal ids count once.  Other columns are ignored.
    """
    runs = benchmark_runs(benchmark, window)
    sizes = {r[0]: r[1] for r in runs.groupBy("_window").count().collect()}
    if sum(sizes.values()) <= BROADCAST_ROWS:
        runs = F.broadcast(runs)
    tokens, around = F.col("tokens"), window // 2
    probes = F.concat(*(_runs(tokens, n, (n + 1) // 2) for n in sorted(sizes) or [window]))
    probed = (documents.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                               words(F.col("text")).alias("tokens"))
              .select("row", "doc_id", F.size(tokens).cast("long").alias("n_words"),
                      F.posexplode_outer(probes).alias("nth", "r")))
    met = probed.join(runs, (F.col("r.key") == F.col("_key")) & (F.col("r.window") == F.col("_window")), "left")
    left = _common(F.col("r.before"), F.col("_before"), around)
    right = _common(F.col("r.after"), F.col("_after"), around)
    reach = F.when(F.col("r.run") == F.col("_run"), F.struct(
        (F.col("r.at") - left).alias("start"), (F.col("r.at") + F.size("r.run") + right).alias("end")))
    hits = met.select("row", "doc_id", "n_words", "nth", "items", "_window", reach.alias("reach")).withColumn(
        "hit", F.col("reach.end") - F.col("reach.start") >= F.col("_window"))
    # A document's first run stays even without a hit, so that every document has a row.
    found = (hits.where("hit or coalesce(nth, 0) = 0").groupBy("row", "doc_id", "n_words").agg(
        F.array_sort(F.collect_set(F.when(F.col("hit"), F.col("reach")))).alias("reaches"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(F.col("hit"), F.col("items")))))).alias("item_ids")))
    covered = F.aggregate(
        "reaches", F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")),
        lambda done, r: F.struct((done["n"] + F.greatest(r["end"] - F.greatest(r["start"], done["to"]), F.lit(0))).alias("n"),
                                 F.greatest(r["end"], done["to"]).alias("to")))["n"].cast("long")
    return found.select("doc_id", "n_words", covered.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        "item_ids").withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that are not contaminated, unchanged; documents without an id stay."""
    bad = contamination(documents, benchmark, window).where("contaminated").select(F.col("doc_id").alias("_bad_id"))
    return documents.join(bad, documents["doc_id"] == F.col("_bad_id"), "left_anti")
