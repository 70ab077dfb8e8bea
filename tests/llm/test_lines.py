"""Shared lines, against a plain loop over all lines."""

from __future__ import annotations

import random
import re

import pytest

from tillroll.llm import lines

from .rows import ODD, by_id, documents, sentences

BLANKS = " \t\n\x0b\x0c\r"


def key_of(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANKS))


def expected(texts: list[tuple[int | None, str | None]]) -> list[tuple]:
    holders: dict[str, set] = {}
    for i, text in texts:
        for line in (text or "").split("\n"):
            if len(key_of(line)) >= 40:
                holders.setdefault(key_of(line), set()).add(-1 if i is None else i)
    gone = {k: max(ids) for k, ids in holders.items() if len(ids) >= 5}
    out = []
    for i, text in texts:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if gone.get(key_of(x), i) == i]
        out.append((i, len(all_lines), len(all_lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def shared_texts() -> list[str | None]:
    """Made-up documents that share lines, some of them in other cases or with blanks around them."""
    rng = random.Random(3)
    common = [sentences(i, 14) for i in range(6)] + ["É" + "é" * 39 + "Z", "x" * 40, "y" * 39, "\x1c" + "z" * 40]
    texts: list[str | None] = []
    for i in range(60):
        picked = [rng.choice([str.upper, str.lower, lambda s: f" \t{s}\r"])(rng.choice(common)) for _ in range(rng.randrange(6))]
        own = [sentences(100 + 7 * i + j, 12) for j in range(rng.randrange(4))]
        texts.append("\n".join(rng.sample(picked + own, len(picked + own))))
    return texts + ODD + ["\n" * 200 + common[0] + "\n" + common[0], common[0]]


@pytest.mark.parametrize("frequent", [1, 1000])
def test_kept_lines_equal_a_plain_loop(spark, monkeypatch, frequent):
    monkeypatch.setattr(lines, "FREQUENT_HASHES", frequent)
    texts = list(enumerate(shared_texts()))
    table = documents(spark, [t for _, t in texts])
    got = lines.with_kept_text(table, lines.keep_bitmaps(table)).collect()
    assert sorted(((r["doc_id"], r["n_lines"], r["n_dropped"], r["kept_text"]) for r in got), key=str) == expected(texts)


def test_rows_that_share_an_id_are_one_document(spark):
    line = sentences(1, 14)
    texts = [(i, line) for i in (1, 2, 3, 4)] + [(4, f"other\n{line}"), (4, line), (None, f"{line}\nmore")]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    got = lines.with_kept_text(table, lines.keep_bitmaps(table)).collect()
    kept = sorted(((r["doc_id"] or -1, r["kept_text"]) for r in got))
    assert kept == [(-1, "more"), (1, ""), (2, ""), (3, ""), (4, f"other\n{line}"), (4, line), (4, line)]


def test_bitmaps_name_only_words_that_lose_lines(spark):
    line = sentences(1, 14)
    table = documents(spark, ["\n" * 70 + line] + [line] * 4)
    keep = by_id(lines.keep_bitmaps(table))
    assert [(w["word"], w["bits"]) for w in keep[0]["keep"]] == [(1, ~(1 << 6))]
    assert 4 not in keep


def test_an_empty_table_gives_an_empty_result(spark):
    table = documents(spark, [])
    assert lines.with_kept_text(table, lines.keep_bitmaps(table)).count() == 0
