"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams, fitted by FTRL-proximal.

FTRL keeps one learning rate per weight and an L1 penalty that leaves most weights at exactly zero,
so the model that tasks receive is a short list of (feature, weight) however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.labelled import fit_logistic
from tillroll.llm.text import ALPHANUMERIC, mix64, slices, sums_by_text, word_hashes, words_of

FEATURE_BITS = 20
#: Distances between the two words of a pair: 1 is a bigram, more are skip-grams.
PAIR_DISTANCES = (1, 2, 3)
#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 8_000


def features_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts as parallel arrays (text number, feature), repeats included.

    Words are runs of ASCII letters, digits and characters beyond ASCII, in lower case.  Features
    are single words and ordered pairs of words up to three places apart within one text.
    """
    words, offsets = words_of(texts, ALPHANUMERIC)
    hashes = word_hashes(words)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    shift = np.uint64(64 - FEATURE_BITS)
    where, found = [text], [hashes >> shift]
    for d in PAIR_DISTANCES:
        same = text[d:] == text[:-d]
        where.append(text[d:][same])
        found.append(mix64(hashes[:-d][same] * np.uint64(2 * d + 1) + hashes[d:][same]) >> shift)
    return np.concatenate(where), np.concatenate(found).astype(np.int64)


@dataclass(frozen=True)
class SparseWeights:
    """Bias and the non-zero weights by feature."""

    bias: float
    features: np.ndarray
    weights: np.ndarray

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
        table[self.features] = self.weights
        return table


def fit_ftrl(
    rows: Iterable[tuple[np.ndarray, int]], passes: int = 4, alpha: float = 0.3, beta: float = 1.0, l1: float = 8.0, l2: float = 0.0
) -> SparseWeights:
    """FTRL-proximal over (distinct features, label 0 or 1) rows, in their order.

    Without rows the model has no weights and scores every text 0.5.
    """
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
    bias_z = bias_n = 0.0

    def weights(zs: np.ndarray, ns: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zs) > l1, -(zs - np.sign(zs) * l1) / ((beta + np.sqrt(ns)) / alpha + l2), 0.0)

    def bias() -> float:
        return -bias_z / ((beta + bias_n**0.5) / alpha)

    rows = list(rows)
    for _ in range(passes):
        for features, label in rows:
            zs, ns = z[features], n[features]
            w, b = weights(zs, ns), bias()
            error = 1 / (1 + np.exp(-np.clip(w.sum() + b, -35, 35))) - label
            grown = np.sqrt(ns + error * error)
            z[features] = zs + error - (grown - np.sqrt(ns)) / alpha * w
            n[features] = ns + error * error
            bias_z += error - ((bias_n + error * error) ** 0.5 - bias_n**0.5) / alpha * b
            bias_n += error * error
    w = weights(z, n)
    kept = np.flatnonzero(w)
    return SparseWeights(bias(), kept, w[kept].astype(np.float32))


def _distinct(where: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort((where << FEATURE_BITS) | found)
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return keys >> FEATURE_BITS, keys & ((1 << FEATURE_BITS) - 1)


def fit_toxicity(sample: DataFrame) -> SparseWeights:
    """The model of a bounded sample with ``text`` and ``label``; texts are hashed in tasks."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                where, found = _distinct(*features_of(part["text"]))
                ends = np.searchsorted(where, np.arange(part.num_rows + 1)).tolist()
                packed = found.astype(np.uint32)
                sets = [packed[a:b].tobytes() for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(sets, pa.binary()), part["label"]], ["features", "label"])

    rows = sample.select("text", "label").mapInArrow(hashed, "features binary, label int").toArrow()
    # One order on every run, whatever order tasks end in.
    pairs = sorted(zip(rows["features"].to_pylist(), rows["label"].to_pylist()), key=lambda r: (hash_key(r[0]), r[1]))
    return calibrated([(np.frombuffer(f, np.uint32).astype(np.int64), y) for f, y in pairs])


def calibrated(rows: list[tuple[np.ndarray, int]]) -> SparseWeights:
    """FTRL weights of three quarters of the rows, scaled so that scores of the last quarter are probabilities."""
    raw = fit_ftrl(r for i, r in enumerate(rows) if i % 4)
    table, rest = raw.dense(), rows[::4]
    margin = np.array([table[f].sum() + raw.bias for f, _ in rest], dtype=float).reshape(-1, 1)
    constant, slope = fit_logistic(margin, np.array([y for _, y in rest], dtype=float))
    if slope <= 0:  # too few rows of one label to tell
        return raw
    return SparseWeights(constant + slope * raw.bias, raw.features, (raw.weights * slope).astype(np.float32))


def hash_key(packed: bytes) -> tuple[int, bytes]:
    """A shuffling but repeatable sort key of one text's packed features."""
    ids = np.frombuffer(packed, np.uint32)
    return int(mix64(np.array([ids.sum(dtype=np.uint64) + np.uint64(len(ids))]))[0]), packed


def score_texts(texts: pa.Array, table: np.ndarray, bias: float) -> np.ndarray:
    """Probability of label 1 for each text; null counts as empty."""
    where, found = features_of(texts)
    weighty = table[found] != 0
    where, found = _distinct(where[weighty], found[weighty])
    total = sums_by_text(table[found].astype(np.float64), np.searchsorted(where, np.arange(len(texts) + 1)))
    return 1 / (1 + np.exp(-np.clip(total + bias, -35, 35)))


def toxicity_scores(documents: DataFrame, model: SparseWeights) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; the whole text counts.

    A null or empty text scores the model's base rate.  Repeated rows are scored each by itself, and
    other columns are ignored.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.dense()
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(score_texts(part["text"], table, model.bias))], ["doc_id", "score"]
                )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scored, "doc_id long, score double")
