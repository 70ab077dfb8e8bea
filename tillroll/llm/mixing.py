"""Mixing sources to target token totals by entropy balancing.

Among all document rates that give each source its target, the balanced ones stay closest to the rates
that documents start from.  They are those starting rates times exp(tilt), with one tilt per source,
and the tilts maximise a concave dual.  Each Newton step needs only one sum per source over all
documents.  The rates are then rounded into whole copies, and what one document's rounding adds or
leaves is carried to the next smaller one, so that a source's total stays close to its target.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import slices, word_counts
from tillroll.session import run_dir

#: Sources in code-point order, null last, take these weights in turn.
WEIGHTS = (5, 2, 1)
#: No document is taken more often, so no source can give more than this times its size.
MOST_COPIES = 3
#: Documents rounded one after another; larger sources are dealt into parts of about this many.
PART_ROWS = 2_000


def targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Each source's target: its weight's share of all sizes, at most ``MOST_COPIES`` times its own size.

    What sources cannot give is shared again among the rest by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(names)}
    out: dict[str | None, float] = {}
    left, open_ = float(sum(sizes.values())), set(names)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit > MOST_COPIES * sizes[s]}
        for s in full:
            out[s] = float(MOST_COPIES * sizes[s])
            left -= out[s]
        open_ -= full
        if not full:
            out |= {s: weight[s] * unit for s in open_}
            break
    return out


def solve_tilts(sized: DataFrame, wanted: dict[str | None, float], tolerance: float = 1e-6, rounds: int = 60) -> dict[str | None, float]:
    """The tilt of each source at which its documents' rates give its target.

    ``sized`` has ``source``, ``size`` and ``start`` (the rate that a document starts from).
    """
    spark = sized.sparkSession
    tilt = dict.fromkeys(wanted, 0.0)
    for _ in range(rounds):
        now = F.broadcast(spark.createDataFrame(list(tilt.items()), "name string, tilt double"))
        rate = F.col("start") * F.exp("tilt")
        sums = (
            sized.join(now, F.col("source").eqNullSafe(F.col("name")))
            .groupBy("source")
            .agg(
                F.sum(F.col("size") * F.least(rate, F.lit(float(MOST_COPIES)))).alias("total"),
                F.sum(F.when(rate < MOST_COPIES, F.col("size") * rate).otherwise(0.0)).alias("slope"),
            )
            .collect()
        )
        off = 0.0
        for source, total, slope in sums:
            miss = wanted[source] - total
            if slope > 0 and abs(miss) > tolerance * max(wanted[source], 1.0):
                tilt[source] += max(-1.0, min(1.0, miss / slope))
                off = max(off, abs(miss))
        if not off:
            break
    return tilt


def rounded(size: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Whole copies of documents in the order given, each making up for what the ones before it left."""
    copies, carried = [], 0.0
    for s, r in zip(size.tolist(), rate.tolist()):
        n = min(MOST_COPIES, max(0, math.floor(r + carried / s + 0.5))) if s else round(min(r, MOST_COPIES))
        carried += (r - n) * s
        copies.append(n)
    return np.array(copies, dtype=np.int64)


def mix(documents: DataFrame) -> DataFrame:
    """How often the mix takes each document.

    Columns: ``doc_id``, ``source``, ``size`` (words between white space), ``source_size``, ``target``
    (of the source), ``taken`` (words taken, repeats counted) and ``copies``.  Documents are expected
    to come from a list of sources short enough for the driver.  A null source is a source of its own.
    Null and empty texts have size 0 and take no words.  Repeated rows are documents of their own.
    No rows give no rows.
    """
    spark = documents.sparkSession
    path = run_dir(spark, "sizes")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                size = word_counts(part["text"]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["source"], pa.array(size), pa.array(np.ones(len(size)))], ["doc_id", "source", "size", "start"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))
    texts.mapInArrow(measured, "doc_id long, source string, size long, start double").write.parquet(path)
    sized = spark.read.parquet(path)
    sums = {s: (size, rows) for s, size, rows in sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect()}
    wanted = targets({s: size for s, (size, _) in sums.items()})
    tilt = solve_tilts(sized, wanted)
    table = spark.createDataFrame(
        [(s, size, wanted[s], tilt[s], 1 + rows // PART_ROWS) for s, (size, rows) in sums.items()],
        "name string, source_size long, target double, tilt double, parts long",
    )

    def copies_of(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("doc_id", "ascending")])
        size = group["size"].to_numpy()
        copies = rounded(size, group["rate"].to_numpy())
        return group.select(["doc_id", "source", "size", "source_size", "target"]).append_column("taken", pa.array(size * copies)).append_column("copies", pa.array(copies))

    return (
        sized.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
        .withColumn("rate", F.least(F.col("start") * F.exp("tilt"), F.lit(float(MOST_COPIES))))
        .groupBy("source", "part")
        .applyInArrow(copies_of, "doc_id long, source string, size long, source_size long, target double, taken long, copies long")
    )


def mixed(documents: DataFrame) -> DataFrame:
    """``documents`` with each row as often as ``mix`` takes it, and not at all where that is 0.

    Rows alike in id and source are taken equally often.
    """
    taken = mix(documents).groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source")).agg(F.max("copies").alias("_copies"))
    wanted = taken.where("_copies > 0").withColumn("_copy", F.sequence(F.lit(1), F.col("_copies").cast("int")))
    same = documents["doc_id"].eqNullSafe(F.col("_id")) & documents["source"].eqNullSafe(F.col("_source"))
    return documents.join(wanted, same).withColumn("_copy", F.explode("_copy")).select(*[documents[c] for c in documents.columns])
