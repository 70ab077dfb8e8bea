"""Small documents for the tests; all texts, names and numbers are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"
ODD = [None, "", " \t\n ", "one", "One  two", "é ß 日本語 🙂 word", "\x1c a b", "x" * 5000, "again and again " * 2000]


def sentences(seed: int, words: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def documents(spark, texts: list[str | None], sources: list[str | None] | None = None):
    """A table with the texts in order, and a column ``score`` that operators also return."""
    sources = sources or [f"s{i % 3}" for i in range(len(texts))]
    return spark.createDataFrame([(i, t, None, s, None, None) for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}
