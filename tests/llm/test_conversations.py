"""Repair of conversations, against trying every possible list of edits.  All turns are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from tillroll.llm import conversations as conv

SCHEMA = "conv_id long, turn long, role string, text string, step string"


def all_repairs(rows: str, most_added: int):
    """Cost and initials of every list of edits with a valid result."""
    for edits in itertools.product("KRD", repeat=len(rows)):
        for added in range(most_added + 1):
            for places in itertools.combinations_with_replacement(range(len(rows) + 1), added):
                audit = "".join("I" * places.count(i) + e for i, e in enumerate(edits)) + "I" * places.count(len(rows))
                kept = [(e, r) for e, r in zip(edits, rows) if e != "D"]
                if any(r == "-" for _, r in kept):
                    continue
                cost = 5 * added + sum({"K": 0, "R": 1, "D": 2}[e] + 5 * (r.isupper() and e != "D") for e, r in zip(edits, rows))
                shape, i = "", 0
                for letter in audit:
                    row = rows[i] if letter != "I" else ""
                    i += letter != "I"
                    shape += {"K": row.lower(), "R": "?", "I": "?", "D": ""}[letter]
                if any(re.fullmatch("(s?(ua)+)?", "".join(x)) for x in itertools.product(*[("u", "a") if c == "?" else (c,) for c in shape])):
                    yield cost, audit


def test_the_cheapest_edits_are_found():
    rng = random.Random(1)
    cases = {""} | {"".join(rng.choice("suaouaUA-") for _ in range(rng.randrange(1, 6))) for _ in range(150)}
    for rows in sorted(cases):
        assert conv.lightest_repair(rows) == min(all_repairs(rows, 2)), rows


def test_long_conversations_are_repaired_block_by_block(monkeypatch):
    rng = random.Random(2)
    cases = ["".join(rng.choice("suauauaU-o") for _ in range(300)), "u" * 301, "a" * 200, "ua" * 150 + "u"]
    whole = [conv._lightest_repair(rows) for rows in cases]
    for block in (1, 7, 64):
        monkeypatch.setattr(conv, "BLOCK", block)
        assert [conv._lightest_repair(rows) for rows in cases] == whole


def test_report_of_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi!"),
        (2, 5, "user", "Hello there."), (2, 5, "user", "Hello there."), (2, 7, "assistant", "Yes.\t"), (2, 9, "tool", "cut"),
        (3, None, None, None), (3, None, "user", " \n"),
        (None, 1, "assistant", "Alone?"), (None, None, "system", "Be kind."),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = {r["conv_id"]: tuple(r)[1:] for r in conv.repair_report(table).collect()}

    def digest(*turns: str) -> str:
        return hashlib.sha256("\n".join(turns).encode()).hexdigest()

    assert got == {
        "1": (0, 0, 0, 0, 0, 0, "KK", digest("user:Hello there.", "assistant:Hi!")),
        "2": (2, 0, 1, 1, 2, 4, "KDKD", digest("user:Hello there.", "assistant:Yes.\t")),
        "3": (0, 2, 0, 0, 1, 4, "DD", digest()),
        None: (0, 0, 0, 0, 1, 1, "RK", digest("user:Be kind.", "assistant:Alone?")),
    }
    assert conv.repair_report(table.limit(0)).count() == 0


def test_repaired_rows_alternate(spark):
    rows = [(i % 7, i, random.Random(i).choice(["user", "assistant", "system"]), f"Turn {i % 40}.") for i in range(300)]
    steps = conv.repair(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).where("edit != 'D'").orderBy("conv_id", "step").collect()
    for _, turns in itertools.groupby(steps, lambda r: r["conv_id"]):
        assert re.fullmatch("(s?(ua)+)?", "".join(t["role"][0] for t in turns))
