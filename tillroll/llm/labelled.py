"""Bounded samples of labelled documents, for classifiers that are fitted in one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: Column | str, modulus: int) -> Column:
    """crc32 of the id as text, modulo ``modulus``: a split of documents that never changes (null id: null)."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % modulus


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, the same ones on every run.

    Labels are picked in the order of a hash of their id.  Rows without an id or a label are left
    out.  The picked labels are at most ``rows`` rows of two numbers, so they are sent to every task.
    """
    picked = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 30, ridge: float = 1e-3) -> tuple[float, ...]:
    """Logistic regression by Newton's method; one class or no rows give its smoothed share for every text."""
    share = (y.sum() + 1) / (len(y) + 2)
    w = np.zeros(x.shape[1] + 1)
    w[0] = np.log(share / (1 - share))
    if 0 < y.sum() < len(y):
        a = np.column_stack([np.ones(len(x)), x])
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-np.clip(a @ w, -35, 35)))
            hessian = (a * (p * (1 - p))[:, None]).T @ a + ridge * np.eye(len(w))
            step = np.linalg.solve(hessian, a.T @ (y - p) - ridge * w)
            w = w + step * min(1, 5 / max(np.abs(step).max(), 1e-9))
    return tuple(float(v) for v in w)
