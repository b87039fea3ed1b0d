"""Bounded samples of labelled documents, and the calibration that turns raw features into scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """crc32 of the id as text, modulo ``folds``; null ids fall in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, per_class: int) -> DataFrame:
    """``(doc_id, text, label)`` of up to ``per_class`` documents of each class, fold 0 left out.

    Ids are picked by hash from the label table, so only 2 * ``per_class`` ids are broadcast and no
    text is shuffled. Null labels, null ids and null texts take no part.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & (fold(F.col("doc_id"), folds) != 0))
    picked = None
    for value in (0, 1):
        part = (usable.where(F.col(label) == value)
                .select("doc_id", F.lit(value).alias("label")).distinct()
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))
        picked = part if picked is None else picked.union(part)
    return (docs.select("doc_id", "text").where(F.col("text").isNotNull())
            .join(F.broadcast(picked), "doc_id"))


def fit_logistic(features: np.ndarray, target: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights, intercept last, of a ridge logistic regression (Newton steps on a small matrix)."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        penalty = ridge * np.append(np.ones(len(w) - 1), 1e-3)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (p - target) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))
