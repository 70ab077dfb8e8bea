"""Repair of conversations whose turns are missing, empty, repeated, cut short or out of order.

A repaired conversation may start with a system turn, and then user and assistant take turns.  Finding
the cheapest edits is a search for a lightest derivation: an item says that the first i rows are
repaired and whose turn came last, and it follows from an earlier item together with one edit.  Items
leave an agenda in the order of their cost, then of their edits' initials, so that the first
derivation of each item is its lightest.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import run_dir

#: Rows that one agenda covers; the next one starts from the items it ends with.
BLOCK = 512
#: Whose turn came last: nobody's yet, the system's, the user's or the assistant's.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
#: The speaker that an added or relabelled turn gets after each last speaker.
NEXT = {NOBODY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEEP, RELABEL, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, RELABEL: 1, DELETE: 2, INSERT: 5}
#: Added for a row that ends in mid-sentence and is not deleted.
CUT_SHORT = 5
#: A row that must go.
UNUSABLE = "-"

_BLANKS = "\t\n\x0b\x0c\r "


def edits_of(row: str) -> list[tuple[str, int]]:
    """Edits that a row allows, with their costs.

    A row is ``s``, ``u``, ``a`` or ``o`` (another role), in upper case if cut short, or ``-`` if unusable.
    """
    extra = CUT_SHORT * row.isupper()
    return [(DELETE, COST[DELETE])] + [(e, COST[e] + extra) for e in (KEEP, RELABEL) if row != UNUSABLE]


def speaker_after(last: int, edit: str, row: str) -> int | None:
    """Who spoke last once the edit is made, or nothing if it can't follow ``last``."""
    if edit == DELETE:
        return last
    if edit == KEEP:
        kept = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(row.lower())
        return kept if kept == NEXT[last] or (kept == SYSTEM and last == NOBODY) else None
    return NEXT[last]


def _lightest_items(start: dict[int, tuple[int, str]], rows: str) -> dict[int, tuple[int, str]]:
    """Cost and edits of the lightest items that cover ``rows``, by last speaker, from those that came before.

    Earlier edits are compared once: only where one list of edits begins another does its rest still count.
    """
    roots: list[str] = []
    for edits in sorted(e for _, e in start.values()):
        if not roots or not edits.startswith(roots[-1]):
            roots.append(edits)
    agenda = []
    for last, (cost, edits) in start.items():
        root = next(i for i, r in enumerate(roots) if edits.startswith(r))
        agenda.append((cost, root, edits[len(roots[root]) :], 0, last))
    heapq.heapify(agenda)
    final: set[tuple[int, int]] = set()
    found = {}
    while agenda:
        cost, root, edits, covered, last = heapq.heappop(agenda)
        if (covered, last) in final:
            continue
        final.add((covered, last))
        heapq.heappush(agenda, (cost + COST[INSERT], root, edits + INSERT, covered, NEXT[last]))
        if covered == len(rows):
            found[last] = cost, roots[root] + edits
            continue
        row = rows[covered]
        for edit, price in edits_of(row):
            speaker = speaker_after(last, edit, row)
            if speaker is not None:
                heapq.heappush(agenda, (cost + price, root, edits + edit, covered + 1, speaker))
    return found


def _lightest_repair(rows: str) -> tuple[int, str]:
    items = {NOBODY: (0, "")}
    for at in range(0, len(rows), BLOCK):
        items = _lightest_items(items, rows[at : at + BLOCK])
    return min(items[last] for last in (NOBODY, ASSISTANT) if last in items)


_remembered_repair = lru_cache(maxsize=1 << 16)(_lightest_repair)


def lightest_repair(rows: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits that repair the rows (see ``edits_of``); of equally cheap ones, the first in ASCII order."""
    return _remembered_repair(rows) if len(rows) <= 64 else _lightest_repair(rows)


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation with an iterator over its rows, from batches sorted by conversation (the first column)."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
    return groupby(rows, itemgetter(0))


def _edit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each edit: its number, the row it edits (none if it adds one) and the speaker it sets."""

    def edits() -> Iterator[tuple]:
        for conversation, rows in _grouped(batches):
            symbols = "".join([symbol for _, _, symbol in rows])
            _, audit = lightest_repair(symbols)
            last, row = NOBODY, 0
            for step, edit in enumerate(audit):
                last = speaker_after(last, edit, symbols[row] if edit != INSERT else "")
                role = (None, "system", "user", "assistant")[last] if edit in (RELABEL, INSERT) else None
                yield conversation, step, None if edit == INSERT else row, edit, role
                row += edit != INSERT

    yield from _batches(edits(), ["conv_id", "step", "row", "edit", "new_role"], [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()])


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)

    for row in rows:
        held.append(row)
        if len(held) == size:
            yield batch()
            held = []
    if held:
        yield batch()


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(_BLANKS))


def with_faults(conversations: DataFrame) -> DataFrame:
    """The rows of each conversation numbered by turn, with ``fault``: blank, duplicate, truncated or null.

    One shuffle brings a conversation's rows together.  They are sorted there but never held in memory.
    """
    rows = conversations.select(
        F.col("conv_id").cast("string").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumns({"_a": F.xxhash64("role", "text"), "_b": F.xxhash64(F.lit(1), "text", "role")})
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "_a", "_b").orderBy(F.col("turn").asc_nulls_first())
    said = _trimmed(F.col("text"))
    fault = (
        F.when(said == "", "blank").when(F.col("_nth") > 1, "duplicate").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    counted = rows.repartition("conv_id").withColumn("_nth", F.row_number().over(same)).withColumn("row", F.row_number().over(in_order).cast("long") - 1)
    return counted.select("conv_id", "row", "turn", "role", "text", fault.alias("fault"))


def repair(conversations: DataFrame) -> DataFrame:
    """All edits that repair the conversations, with the rows they give.

    Returns ``conv_id`` (as text), ``step`` (the edit's number), ``edit`` (K keep, R relabel, D delete, I
    insert), ``cost``, ``turn``, ``role`` and ``text`` after the edit, ``old_role``, ``fault`` and ``row``
    (both null for an added turn).  Rows whose edit is not D, in the order of ``step``, are the repaired
    conversation.

    Rows are taken by ``turn``, a null one first, then by role and text, so that repeated rows stand
    together.  A null role or text counts as empty, rows with a null ``conv_id`` are one conversation, and
    other columns are ignored.  An empty table gives an empty result.
    """
    spark = conversations.sparkSession
    folder = run_dir(spark, "conversations")
    with_faults(conversations).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    initial = F.substring("role", 1, 1)
    symbol = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), UNUSABLE).when(F.col("fault") == "truncated", F.upper(symbol)).otherwise(symbol)
    narrow = rows.select("conv_id", "row", symbol.alias("symbol")).repartition("conv_id").sortWithinPartitions("conv_id", "row")
    edits = narrow.mapInArrow(_edit_rows, "conv_id string, step long, row long, edit string, new_role string")
    old = rows.select(F.col("conv_id").alias("_conv"), F.col("row").alias("_row"), "turn", F.col("role").alias("old_role"), "text", "fault")
    joined = edits.join(old, edits["conv_id"].eqNullSafe(old["_conv"]) & (edits["row"] == old["_row"]), "left")
    price = F.create_map(*[F.lit(x) for pair in COST.items() for x in pair])[F.col("edit")]
    cut = F.when((F.col("fault") == "truncated") & (F.col("edit") != DELETE), CUT_SHORT).otherwise(0)
    return joined.select(
        "conv_id", "step", "edit", (price + cut).cast("long").alias("cost"), "turn",
        F.coalesce("new_role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "old_role", "fault", "row",
    )


def _report_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def reports() -> Iterator[tuple]:
        for conversation, steps in _grouped(batches):
            counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
            audit, digest, separator = [], hashlib.sha256(), ""
            first = last = before = None
            turns = illegal = total = 0
            for _, _, edit, cost, turn, role, text, old_role, fault in steps:
                audit.append(edit)
                total += cost
                if edit != DELETE:
                    digest.update(f"{separator}{role}:{text}".encode())
                    separator = "\n"
                if edit == INSERT:
                    continue
                if fault:
                    counts[fault] += 1
                illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                before = old_role[:1]
                if turn is not None:
                    turns += turn != last
                    first, last = turn if first is None else first, turn
            gaps = 0 if first is None else last - first + 1 - turns
            yield conversation, gaps, *counts.values(), illegal, total, "".join(audit), digest.hexdigest()

    types = [pa.string(), *[pa.int64()] * 6, pa.string(), pa.string()]
    yield from _batches(reports(), ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"], types)


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per conversation with its faults and its cheapest repair.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` rows by their first
    fault, and ``illegal`` neighbours that may not follow each other.  ``cost`` and ``audit`` are the sum
    and the initials of the edits, and ``repaired_sha256`` digests the repaired turns, one ``role:text`` a
    line.  A digest needs the whole conversation in order, so one task reads it row by row and holds
    only its initials.  Odd rows are treated as in ``repair``.
    """
    steps = repair(conversations).select("conv_id", "step", "edit", "cost", "turn", "role", "text", "old_role", "fault")
    ordered = steps.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return ordered.mapInArrow(
        _report_rows,
        "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string",
    )
