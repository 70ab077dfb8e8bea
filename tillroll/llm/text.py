"""Words of whole texts as Arrow arrays, for operators that work batch by batch inside Spark tasks.

Texts are handled as UTF-8 bytes.  Every separator used here is an ASCII byte, which never occurs
inside a multi-byte character, so cutting bytes gives the same words as cutting code points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Small enough for temporary arrays to stay in cache and in memory that the process already holds.
SLICE_BYTES = 1 << 20


def slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive pieces of ``batch`` with about ``max_bytes`` of text each (one longer text stays whole)."""
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as bytes, and the n + 1 offsets at which they start; null counts as empty."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.string())])
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def _byte_table(separators: bytes) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[list(separators)] = ord(" ")
    return table


#: Lower-cases A-Z and leaves words of anything but white space.
SPACED = _byte_table(bytes([*range(9, 14), 32]))
#: Lower-cases A-Z and leaves words of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = _byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def words_of(texts: pa.Array, table: np.ndarray = SPACED) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in order, and for each text the offset of its first word (n + 1 offsets)."""
    raw, at = joined_bytes(texts)
    mapped = table[raw]
    inside = mapped != 32
    starts_here = inside.copy()
    starts_here[1:] &= ~inside[:-1]
    first = at[:-1][at[:-1] < at[1:]]  # a text's first byte starts a word even if the text before ended in one
    starts_here[first] = inside[first]
    ends_here = inside.copy()
    ends_here[:-1] &= ~inside[1:]
    last = first[1:] - 1
    ends_here[last] = inside[last]
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1
    offsets = np.searchsorted(starts, at)
    packed = mapped[inside]
    bounds = np.zeros(len(starts) + 1, dtype=np.int32)
    np.cumsum(ends - starts, out=bounds[1:])
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(packed)])
    return words, offsets


def word_counts(texts: pa.Array) -> np.ndarray:
    """Number of words between white space in each text."""
    raw, at = joined_bytes(texts)
    inside = SPACED[raw] != 32
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = at[:-1][at[:-1] < at[1:]]
    starts[first] = inside[first]
    return np.diff(np.searchsorted(np.flatnonzero(starts), at))


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets; 0 for an empty stretch."""
    out = np.zeros(len(offsets) - 1, dtype=np.float64)
    full = offsets[:-1] < offsets[1:]
    if full.any():
        out[full] = np.add.reduceat(values, offsets[:-1][full])
    return out


_ODD1, _ODD2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * _ODD1
    x = (x ^ (x >> np.uint64(29))) * _ODD2
    return x ^ (x >> np.uint64(32))


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial of its bytes, scrambled; the same in every process."""
    _, offsets, data = words.buffers()
    at = np.frombuffer(offsets, dtype=np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    if not len(words):
        return np.empty(0, np.uint64)
    raw = np.frombuffer(data, dtype=np.uint8)
    length = at[1:] - at[:-1]
    out = np.full(len(words), 0x243F6A8885A308D3, dtype=np.uint64)
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    eights = np.lib.stride_tricks.as_strided(padded, shape=(len(padded) - 7, 8), strides=(1, 1))
    left, rows = length, np.arange(len(words))
    step = 0
    while len(rows):
        block = np.ascontiguousarray(eights[at[rows] + 8 * step]).view(np.uint64).ravel()
        short = np.minimum(left, 8).astype(np.uint64)
        block = np.where(short == 8, block, block & ((np.uint64(1) << (short * np.uint64(8) % np.uint64(64))) - np.uint64(1)))
        out[rows] = mix64(out[rows] ^ block) + short
        keep = left > 8
        rows, left, step = rows[keep], left[keep] - 8, step + 1
    return mix64(out)
