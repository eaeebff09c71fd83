"""Bounded samples of labelled documents, and calibration of raw scores to probabilities."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def examples(labels: DataFrame, label: str, learn: Column, per_class: int) -> DataFrame:
    """At most ``per_class`` ids for each label 0 and 1: example_id, label, and how many labelled rows each stands for.

    Only rows where ``learn`` holds count.  The smallest hashes of the ids are taken, so the sample is the same in
    every run and for every order of the rows.  Rows without an id or a label of 0 or 1 are left out.
    """
    known = labels.where(learn).select(F.col("doc_id").alias("example_id"), F.col(label).cast("int").alias("label")).where(
        "example_id is not null and label in (0, 1)").groupBy("example_id").agg(F.max("label").alias("label"))
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    parts = [known.where(F.col("label") == value).orderBy(F.xxhash64("example_id"), "example_id").limit(per_class)
             .withColumn("weight", F.lit(totals.get(value, 0) / max(min(totals.get(value, 0), per_class), 1)))
             for value in (0, 1)]
    return parts[0].union(parts[1])


class Calibration:
    """A logistic curve from a raw score to the probability of label 1, fitted to weighted examples."""

    def __init__(self, raw: np.ndarray, label: np.ndarray, weight: np.ndarray, ridge: float = 1e-3, steps: int = 50):
        self.mean, self.scale = (float(raw.mean()), float(raw.std()) or 1.0) if len(raw) else (0.0, 1.0)
        self.slope = 0.0
        share = (float((label * weight).sum()) + 0.5) / (float(weight.sum()) + 1)
        self.shift = math.log(share / (1 - share))
        if len(set(label.tolist())) < 2:
            return  # nothing to tell apart: every score is the share of label 1
        x = np.column_stack([(raw - self.mean) / self.scale, np.ones(len(raw))])
        w, b = weight / weight.sum(), np.array([0.0, self.shift])
        for _ in range(steps):  # Newton's method
            p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
            slope = x.T @ (w * (p - label)) + ridge * b * [1, 0]
            curve = (x * (w * p * (1 - p))[:, None]).T @ x + np.diag([ridge, 1e-9])
            step = np.linalg.solve(curve, slope)
            b = b - np.clip(step, -2, 2)
            if np.abs(step).max() < 1e-8:
                break
        self.slope, self.shift = map(float, b)

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (raw - self.mean) / self.scale + self.shift, -30, 30)))
