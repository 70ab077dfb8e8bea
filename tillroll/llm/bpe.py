"""Byte-pair encoding and decoding by an automaton over tokens.

The automaton reads tokens, and it accepts exactly the token sequences that byte-pair merging
produces.  It starts as one state that every base symbol leads back to.  Each merge (u, v) -> w, in
order, adds one gadget: the state after u loses its arc for v, and every state with an arc for u gets
one for w, which leads to where v led.  So a state is known by the token that led to it, and stores
only the one arc that its gadget took away.  A word is encoded along the only accepted path whose
labels spell it; decoding emits the labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import slices

#: Longer words are encoded one at a time, shorter ones all together.
TOGETHER_BYTES = 32
#: Long words remembered by one task at a time.
CACHE_WORDS = 20_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class TokenAutomaton:
    """Arcs between tokens, compiled from an ordered list of merges."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> None:
        self.taken_away: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for order, (u, v) in enumerate(merges):
            first, second, whole = vocabulary[u], vocabulary[v], vocabulary[u + v]
            self.taken_away.setdefault((first, second), 2 * order)
            self.parts.setdefault(whole, (first, second, 2 * order))
        self.known: dict[tuple[int, int], bool] = {}

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow ``state``, the token before it."""
        key = (state, token)
        if key not in self.known:
            if len(self.known) > 2_000_000:
                self.known.clear()
            self.known[key] = self._has_arc(state, token)
        return self.known[key]

    def _has_arc(self, state: int, token: int) -> bool:
        until = 1 << 62
        while True:
            at, limit = state, until
            while True:
                if self.taken_away.get((at, token), limit) < limit:
                    return False
                if at not in self.parts:
                    break
                _, at, born = self.parts[at]  # a merged token's state was that of its second part
                limit = min(limit, born)
            if token not in self.parts:
                return True
            token, _, born = self.parts[token]  # a merged token has an arc where its first part had one
            until = min(until, born + 1)


class Encoder(dict):
    """Maps a word to its ids (little-endian unsigned 32-bit) and its labels; works out words it has not met."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        spec = json.loads(definition)
        model = spec["model"]
        suffix = model.get("end_of_word_suffix") or ""
        vocabulary = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = TokenAutomaton(vocabulary, merges)
        self.inner = {t: i for t, i in vocabulary.items() if not (suffix and t.endswith(suffix))}
        self.final = {t[: len(t) - len(suffix)]: i for t, i in vocabulary.items() if t.endswith(suffix)}
        self.label = {i: t for t, i in vocabulary.items()}
        self.packed = {i: i.to_bytes(4, "little") for i in self.label}
        self.longest = max(map(len, vocabulary))
        self.byte_map = byte_characters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)"
        self.specials = re.compile(f"({names})")
        self.irregular = re.compile(f"{names}|'(?:[stmd]|re|ve|ll)")
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern)
        self.tables = TransitionTables(self)

    def __missing__(self, word: str) -> tuple[bytes, str]:
        if len(self) > CACHE_WORDS:
            self.clear()
        ids = self.path("".join([self.byte_map[b] for b in word.encode()]))
        out = self[word] = b"".join([self.packed[i] for i in ids]), " ".join([self.label[i] for i in ids])
        return out

    def path(self, symbols: str) -> list[int]:
        """Tokens of the accepted path that spells ``symbols``.

        Longer tokens are tried first.  Only one path leads to any position, so a position from which
        the end could not be reached is never entered again.
        """
        n, longest, has_arc = len(symbols), self.longest, self.automaton.has_arc
        ids: list[int] = []
        starts: list[int] = []
        left: set[int] = set()
        start, end = 0, n if n <= longest else longest
        while start < n:
            found = None
            while end > start:
                found = self.final.get(symbols[start:]) if end == n else self.inner.get(symbols[start:end])
                if found is not None and end not in left and (not ids or has_arc(ids[-1], found)):
                    break
                end -= 1
            if end > start:
                ids.append(found)
                starts.append(start)
                start, end = end, min(n, end + longest)
            else:
                left.add(start)
                end, start = start - 1, starts.pop()
                ids.pop()
        return ids

    def normalized(self, text: str) -> str:
        # Character by character, a capital sigma has one lower-case form.
        return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def encode(self, text: str) -> tuple[bytes, str]:
        """Packed ids of a whole text and the text that they decode to."""
        ids: list[bytes] = []
        labels: list[str] = []
        for part in self.specials.split(text):
            if part in self.special:
                ids.append(self.special[part].to_bytes(4, "little"))
                labels.append(part)
            else:
                found = [self[w] for w in self.words.findall(self.normalized(part))]
                ids += [f[0] for f in found]
                labels += [f[1] for f in found]
        return b"".join(ids), " ".join(labels)

    def encode_all(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """``encode`` for many texts, which works out each distinct word once.

        Without special tokens and contractions, words are runs of one class of character.
        """
        out: list[tuple[bytes, str] | None] = [None] * len(texts)
        simple, rows = [], []
        for row, text in enumerate(texts):
            lower = self.normalized(text)
            if self.irregular.search(lower):
                out[row] = self.encode(text)
            else:
                simple.append(lower)
                rows.append(row)
        codes, at, words = split_by_class("\n".join(simple), np.array([len(t) for t in simple], dtype=np.int64))
        ids, labels = self.encode_words(words)
        codes = codes.tolist()
        for row, a, b in zip(rows, at, at[1:]):
            mine = codes[a:b]
            out[row] = b"".join([ids[c] for c in mine]), " ".join([labels[c] for c in mine])
        return out

    def encode_words(self, words: pa.StringArray) -> tuple[list[bytes], list[str]]:
        """Packed ids and labels of each word; all short words move through the automaton in step."""
        if not len(words):
            return [], []
        _, offsets, data = words.buffers()
        at = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
        flat, bounds, rows = self.tables.run(np.frombuffer(data, np.uint8), at[:-1], np.diff(at))
        packed, names = flat.astype("<u4").tobytes(), [self.label[i] for i in flat.tolist()]
        ids: list[bytes | None] = [None] * len(words)
        labels: list[str | None] = [None] * len(words)
        bounds = bounds.tolist()
        for row, a, b in zip(rows.tolist(), bounds, bounds[1:]):
            ids[row], labels[row] = packed[4 * a : 4 * b], " ".join(names[a:b])
        for row in np.flatnonzero(np.diff(at) > TOGETHER_BYTES).tolist():
            ids[row], labels[row] = self[words[row].as_py()]
        return ids, labels


class TransitionTables:
    """The automaton's tokens and arcs as hash tables that many words look up at once."""

    STEP = np.uint64(0x100000001B3)
    SPREAD = np.uint64(0x9E3779B97F4A7C15)
    FINAL = np.uint64(0x5851F42D4C957F2D)

    def __init__(self, encoder: "Encoder") -> None:
        self.has_arc = encoder.automaton.has_arc
        byte_of = {c: b for b, c in enumerate(encoder.byte_map)}
        spelled = [(t, i, False) for t, i in encoder.inner.items()] + [(t, i, True) for t, i in encoder.final.items()]
        spelled = [x for x in spelled if 0 < len(x[0]) <= TOGETHER_BYTES]
        self.longest = max(len(t) for t, _, _ in spelled)
        step, keys = int(self.STEP), []
        for t, _, final in spelled:
            h = 0
            for c in t:
                h = (h * step + byte_of[c] + 1) & 0xFFFFFFFFFFFFFFFF
            keys.append(h ^ int(self.FINAL) * final)
        keys, ids = np.array(keys, np.uint64), np.array([i for _, i, _ in spelled], np.int32)
        self.levels = []  # keys that share a slot go on to the next table
        while len(keys):
            slots = self.slot(keys, 18 + len(self.levels))
            _, first = np.unique(slots, return_index=True)
            table, value = np.zeros(1 << (18 + len(self.levels)), np.uint64), np.full(1 << (18 + len(self.levels)), -1, np.int32)
            table[slots[first]], value[slots[first]] = keys[first], ids[first]
            self.levels.append((table, value))
            keys, ids = np.delete(keys, first), np.delete(ids, first)
        self.power = np.ones(TOGETHER_BYTES + 1, np.uint64)
        np.cumprod(np.full(TOGETHER_BYTES, self.STEP), out=self.power[1:])
        #: Arcs looked up before, by slot: the pair of tokens, twice, plus 1 if the arc exists.
        self.arcs = np.full(1 << 20, 1 << 62, np.uint64)

    def slot(self, keys: np.ndarray, bits: int) -> np.ndarray:
        return (keys * self.SPREAD) >> np.uint64(64 - bits)

    def tokens(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int32)
        for level, (table, value) in enumerate(self.levels):
            slots = self.slot(keys, 18 + level)
            same = table[slots] == keys
            found[same] = value[slots[same]]
        return found

    def arcs_exist(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        pairs = (states.astype(np.uint64) << np.uint64(32)) | tokens.astype(np.uint64)
        slots = self.slot(pairs, 20)
        met = self.arcs[slots]
        new = np.flatnonzero((met >> np.uint64(1)) != pairs)
        if len(new):
            distinct = np.unique(pairs[new])
            answers = np.array([self.has_arc(p >> 32, p & 0xFFFFFFFF) for p in distinct.tolist()], np.uint64)
            entries = (distinct << np.uint64(1)) | answers
            self.arcs[self.slot(distinct, 20)] = entries
            met[new] = entries[np.searchsorted(distinct, pairs[new])]
        return (met & np.uint64(1)).astype(bool)

    def run(self, raw: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all short words end to end, the bounds of each word's ids, and the words' row numbers.

        Exactly one token can end an accepted path at each position of a word, so a word's state at a
        position is that token, found from the states at earlier positions.
        """
        rows = np.argsort(size, kind="stable")
        rows = rows[: np.searchsorted(size[rows], TOGETHER_BYTES, side="right")]
        start, size = start[rows], size[rows]
        longest = int(size[-1]) if len(size) else 0
        prefix = np.zeros((longest + 1, len(rows)), np.uint64)
        token = np.full((longest + 1, len(rows)), -1, np.int32)
        back = np.zeros((longest + 1, len(rows)), np.int64)
        for end in range(1, longest + 1):
            waiting = np.arange(np.searchsorted(size, end), len(rows))
            prefix[end, waiting] = prefix[end - 1, waiting] * self.STEP + raw[start[waiting] + end - 1] + np.uint64(1)
            for begin in range(end - 1, max(0, end - self.longest) - 1, -1):
                key = prefix[end, waiting] - prefix[begin, waiting] * self.power[end - begin]
                found = self.tokens(np.where(size[waiting] == end, key ^ self.FINAL, key))
                good = np.flatnonzero(found >= 0)
                if begin and len(good):
                    good = good[self.arcs_exist(token[begin, waiting[good]], found[good])]
                token[end, waiting[good]], back[end, waiting[good]] = found[good], begin
                waiting = np.delete(waiting, good)
                if not len(waiting):
                    break
        steps, at, live = [], size.copy(), np.arange(len(rows))
        while len(live):
            steps.append((live, token[at[live], live]))
            at[live] = back[at[live], live]
            live = live[at[live] > 0]
        count = np.zeros(len(rows), np.int64)
        for who, _ in steps:
            count[who] += 1
        bounds = np.concatenate([[0], np.cumsum(count)])
        flat = np.empty(bounds[-1], np.int32)
        for n, (who, ids) in enumerate(steps):
            flat[bounds[who + 1] - 1 - n] = ids
        return flat, bounds, rows


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """For each code point: 0 white space, 1 letter, 2 number, 3 anything else."""
    points = "".join(map(chr, range(0xD800))) + "?" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    table = np.full(len(points), 3, dtype=np.uint8)
    for number, pattern in enumerate((r"\s+", r"\p{L}+", r"\p{N}+")):
        for m in regex.finditer(pattern, points):
            table[m.start() : m.end()] = number
    return table


def split_by_class(joined: str, lengths: np.ndarray) -> tuple[np.ndarray, list[int], pa.StringArray]:
    """Words of texts joined by line breaks: a number for each word, where each text's words start, the distinct words."""
    points = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
    kind = character_classes()[points]
    change = np.ones(len(kind) + 1, dtype=bool)
    change[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == 2)
    starts = np.flatnonzero(change[:-1] & (kind != 0))
    text_starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    at = np.searchsorted(starts, text_starts).tolist()
    if not len(starts):
        return np.empty(0, np.int64), at, pa.array([], pa.string())
    width = (1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)).astype(np.uint8)
    inside = kind != 0
    size = np.add.reduceat(np.where(inside, width, 0), starts, dtype=np.int64)
    packed = np.frombuffer(joined.encode(), dtype=np.uint8)[np.repeat(inside, width)]
    bounds = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(packed)]).dictionary_encode()
    return words.indices.to_numpy(), at, words.dictionary


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """One encoder for each Python worker, whatever number of tasks it runs."""
    return Encoder(definition)


def read_definition(spark: SparkSession, path: str) -> str:
    """The tokenizer's JSON file, from the driver's disk or from any store that Spark reads."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as f:
            return f.read()
    return spark.read.text(path, wholetext=True).first()[0]


def encoded(documents: DataFrame, definition: str, with_ids: bool = True) -> DataFrame:
    """Every row's ``doc_id`` with ``n_tokens``, ``ids`` (array of int), ``ids_sha256`` and ``decoded_sha256``.

    A null text is encoded as an empty one: no tokens, which decode to the empty text.  Repeated rows
    are encoded each by itself, and other columns are ignored.  Without ``with_ids`` the ids are left
    out, which is enough to compare two encodings.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    ids_type = pa.list_(pa.int32())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = encoder(shared.value).encode_all
        for batch in batches:
            for part in slices(batch):
                rows = encode_all([t or "" for t in part["text"].to_pylist()])
                columns = {
                    "doc_id": part["doc_id"],
                    "n_tokens": pa.array([len(i) // 4 for i, _ in rows], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(i).hexdigest() for i, _ in rows], pa.string()),
                    "decoded_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for _, t in rows], pa.string()),
                }
                if with_ids:
                    columns["ids"] = pa.array([np.frombuffer(i, "<i4") for i, _ in rows], ids_type)
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
