"""Exact continuous percentiles that never gather a whole group into one task.

``percentile`` in Spark is exact but keeps a value -> count map per group, so
one huge group (the backfill batch) holds all of its distinct values in one
task.  Here the value at a rank is found in three distributed passes:

1. ``approx_percentile`` brackets every wanted rank inside a narrow value band
   (rank error at most ``n / accuracy`` on each side);
2. one aggregate counts the rows below each band and the rows inside it;
3. only the rows inside the bands (a few per ten thousand) are put in order, by
   counts per value, and the two neighbours of each rank are read.

If a band turns out not to hold its rank, it is widened and counted again, so
the result stays exact; only the rows of the final band are ranked.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.frames import values_in_order

ACCURACY = 10_000


def _value_at_ranks(values: DataFrame, column: str, ranks: list[int], lo, hi, below: int) -> dict[int, float]:
    """Values at 0-based global ranks, ranking only the rows with ``lo <= v <= hi``."""
    band = values.filter((F.col(column) >= F.lit(lo)) & (F.col(column) <= F.lit(hi)))
    first = F.col("before") + F.lit(below)
    held = F.filter(F.array(*[F.lit(r) for r in set(ranks)]), lambda r: (r >= first) & (r < first + F.col("n")))
    rows = values_in_order(band, column).select(F.col(column).alias("v"), F.explode(held).alias("r")).collect()
    return {int(r["r"]): float(r["v"]) for r in rows}


def exact_percentiles(df: DataFrame, column: str, fractions: list[float], accuracy: int = ACCURACY) -> tuple[int, list[float | None]]:
    """Row count and continuous percentiles of a non-null numeric column, linear between ranks."""
    values = df.select(F.col(column).cast("double").alias(column)).filter(F.col(column).isNotNull())
    n = values.count()
    if n == 0:
        return 0, [None] * len(fractions)
    slack = 2.0 / accuracy
    out: list[float | None] = []
    for p in fractions:
        pos = p * (n - 1)
        r0, r1 = math.floor(pos), math.ceil(pos)
        width = slack
        while True:
            # The sketch's rank error is at most n / accuracy, so the first band holds
            # both ranks; should it not, the band doubles until it does.
            lo, hi = values.agg(
                F.approx_percentile(column, [max(0.0, p - width), min(1.0, p + width)], accuracy).alias("q")
            ).first()["q"]
            c = values.agg(
                F.count_if(F.col(column) < lo).alias("below"),
                F.count_if((F.col(column) >= lo) & (F.col(column) <= hi)).alias("inside"),
            ).first()
            if c["below"] <= r0 and r1 < c["below"] + c["inside"]:
                break
            width *= 2
        found = _value_at_ranks(values, column, [r0, r1], lo, hi, c["below"])
        out.append(found[r0] + (found[r1] - found[r0]) * (pos - r0))
    return n, out
