"""Text quality by compression with two zstandard dictionaries, one of good and one of bad text.

Text like that which a dictionary was built from compresses better with it.  The difference of a text's two compressed
sizes, divided by its length, is turned into the probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrierlake.llm.labelled import Calibration, examples

#: Labelled documents of each class to learn from: half build the dictionaries, half calibrate.
EXAMPLES = 4000
#: Pieces of text, and characters in each, that a dictionary is built from.
PIECES, PIECE_CHARS = 4000, 1000
DICTIONARY_BYTES = 112 * 1024
LEVEL = 3
#: Texts are compressed in parts of so many characters, so that the dictionary counts all along a long text.
PART_CHARS = 2000


def build_dictionary(pieces: list[str]) -> bytes:
    """A dictionary from pieces of text; where there are too few to train one, the pieces themselves serve."""
    raw = [p.encode() for p in pieces if p]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, raw, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(raw)[-DICTIONARY_BYTES:]


class SizeDifference:
    """(size with the bad dictionary - size with the good one) / length of the text; 0 for a null or empty text."""

    def __init__(self, bad: bytes, good: bytes):
        self.sizes = [zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d) if d else None,
            write_content_size=False, write_dict_id=False).compress for d in (bad, good)]

    def __call__(self, text: str | None) -> float:
        if not text:
            return 0.0
        parts = [text[i:i + PART_CHARS].encode() for i in range(0, len(text), PART_CHARS)]
        bad, good = (sum(len(compress(p)) for p in parts) for compress in self.sizes)
        return (bad - good) / sum(map(len, parts))


def size_differences(documents: DataFrame, dictionaries: tuple[bytes, bytes], calibrated: Calibration | None) -> DataFrame:
    """Replace ``text`` by ``score``: the size difference, or the probability that it stands for."""
    kept = [c for c in documents.columns if c != "text"]

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        difference = SizeDifference(*dictionaries)
        for frame in frames:
            raw = np.array([difference(t) for t in frame["text"]], dtype=np.float64)
            yield frame[kept].assign(score=calibrated(raw) if calibrated else raw)

    schema = ", ".join(f"{c} {documents.schema[c].dataType.simpleString()}" for c in kept)
    return documents.mapInPandas(score, f"{schema}, score double")


def score_quality(documents: DataFrame, labels: DataFrame, learn: Column, label: str = "quality") -> DataFrame:
    """One row per document: doc_id and score, the probability of label 1.

    Learns from at most ``EXAMPLES`` labelled documents of each class for which ``learn`` (a condition on doc_id)
    holds; without examples of both classes, every score is the share of label 1, or 0.5 without any.  Null and empty
    texts are scored as texts between good and bad.  Other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    known = texts.join(F.broadcast(examples(labels, label, learn, EXAMPLES)), F.col("doc_id") == F.col("example_id"))
    halves = known.withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)))
    starts = F.sequence(F.lit(0), F.greatest(F.length("text") - 1, F.lit(0)), F.lit(PIECE_CHARS))
    pieces = halves.where("half = 0 and text != ''").select("doc_id", "label", "text", F.explode(starts).alias("at")).select(
        "label", F.expr(f"substring(text, at + 1, {PIECE_CHARS})").alias("piece"), F.xxhash64("doc_id", "at").alias("draw"))
    bad, good = (build_dictionary([r["piece"] for r in pieces.where(F.col("label") == value)
                                   .orderBy("draw", "piece").limit(PIECES).collect()]) for value in (0, 1))
    sample = size_differences(halves.where("half = 1").select("label", "weight", "text"), (bad, good), None).toPandas()
    calibrated = Calibration(sample["score"].to_numpy(), sample["label"].to_numpy(), sample["weight"].to_numpy())
    return size_differences(texts.withColumn("doc_id", F.col("doc_id").cast("long")), (bad, good), calibrated)
