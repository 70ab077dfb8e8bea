"""Quality scores by compression: a text resembles the class whose dictionary compresses it better.

Two zstandard dictionaries are built, from good and from bad labelled text.  A text is compressed in
windows with each of them.  The difference of the two sizes, normalised by the text's length, and the
text's own density go through a logistic curve fitted on labelled texts that neither dictionary saw.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.labelled import fit_logistic
from tillroll.llm.text import joined_bytes, slices

#: Labelled documents that the dictionaries and the curve are fitted on, at most.
TRAINING_ROWS = 4_000
#: A dictionary keeps helping within a window; without windows its effect fades in long texts.
WINDOW_BYTES = 512
DICTIONARY_BYTES = 256 << 10
LEVEL = 3


def _windows(text: bytes) -> list[bytes]:
    return [text[i : i + WINDOW_BYTES] for i in range(0, len(text), WINDOW_BYTES)]


def build_dictionary(texts: list[bytes]) -> bytes:
    """A dictionary of what recurs in ``texts``; too few texts to train on give their plain bytes."""
    parts = [w for t in texts for w in _windows(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except zstandard.ZstdError:
        return b"".join(parts)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    flags = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
    params = zstandard.ZstdCompressionParameters.from_level(LEVEL, **flags)
    if not dictionary:
        return zstandard.ZstdCompressor(compression_params=params)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=params)


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    #: Of the logistic curve: constant, then one factor for each column of ``measures``.
    curve: tuple[float, ...]


class Measure:
    """Compressed sizes of texts with both dictionaries, as inputs of the curve."""

    def __init__(self, good: bytes, bad: bytes) -> None:
        self.good, self.bad = _compressor(good), _compressor(bad)

    def __call__(self, text: bytes) -> tuple[float, ...]:
        if not text:
            return (0.0, 0.0, 0.0)
        good = bad = 0
        for w in _windows(text):
            good += len(self.good.compress(w))
            bad += len(self.bad.compress(w))
        return ((bad - good) / len(text), min(good, bad) / len(text), 1 / (1 + len(text) / 64))


def fit_compression(texts: list[bytes], labels: list[int]) -> CompressionModel:
    """Every second text of each class builds its dictionary; the rest fit the curve."""
    order = sorted(zip(texts, labels))
    by_class = {c: [t for t, y in order if y == c] for c in (0, 1)}
    good, bad = build_dictionary(by_class[1][::2]), build_dictionary(by_class[0][::2])
    measure = Measure(good, bad)
    rest = [(measure(t), c) for c in (0, 1) for t in by_class[c][1::2]]
    x = np.array([m for m, _ in rest]).reshape(-1, 3)
    return CompressionModel(good, bad, fit_logistic(x, np.array([c for _, c in rest], dtype=float)))


def fit_quality(sample: DataFrame) -> CompressionModel:
    """The model of a bounded sample with ``text`` and ``label`` (1 is good)."""
    rows = sample.select(F.coalesce("text", F.lit("")).alias("text"), "label").toArrow()
    return fit_compression([t.encode() for t in rows["text"].to_pylist()], rows["label"].to_pylist())


class Scorer:
    """Scores of whole texts, null as empty."""

    def __init__(self, model: CompressionModel) -> None:
        self.measure, self.curve = Measure(model.good, model.bad), np.array(model.curve)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        raw, at = joined_bytes(texts)
        data = raw.tobytes()
        x = np.array([self.measure(data[a:b]) for a, b in zip(at.tolist(), at[1:].tolist())])
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + x @ self.curve[1:], -35, 35)))


def quality_scores(documents: DataFrame, model: CompressionModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row; the whole text counts.

    A null text is scored as an empty one.  Repeated rows are scored each by itself, and other
    columns are ignored.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = Scorer(model)
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(score(part["text"]))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scored, "doc_id long, score double")


def accepted(documents: DataFrame, model: CompressionModel, least: float) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose text scores ``least`` or more."""

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = Scorer(model)
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(score(part["text"]) >= least))

    return documents.mapInArrow(passed, documents.schema)
