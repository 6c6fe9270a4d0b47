"""Bounded samples of labelled documents, and a logistic calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HELD_OUT_PART = 2
PARTS = 4


def is_held_out(doc_id) -> F.Column:
    """Whether a document belongs to the quarter that no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % PARTS == HELD_OUT_PART, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Up to ``per_class`` labelled documents of either class, as ``(text, label)``.

    ``labels`` holds ``doc_id`` and an integer column ``label`` of 0 or 1.  Held-out
    documents, null labels and null ids are left out.  Documents are taken in the
    order of a hash of their id, so every run picks the same ones.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    known = known.where(F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    chosen = [
        known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)
    ]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    # At most 2 * per_class ids and labels are sent to the tasks.
    return texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "label")


def logistic_fit(values: np.ndarray, labels: np.ndarray, ones: float = 0.5, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, where ``ones`` is the true share of label 1."""
    design = np.column_stack([values, np.ones(len(values))])
    positive = labels == 1
    weight = np.where(positive, ones / max(positive.sum(), 1), (1 - ones) / max((~positive).sum(), 1))
    fitted = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ fitted, -30, 30)))
        gradient = design.T @ (weight * (chance - labels)) + ridge * fitted * [1e-2, 0]
        curve = (design * (weight * chance * (1 - chance))[:, None]).T @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, gradient)
        fitted -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(fitted[0]), float(fitted[1])
