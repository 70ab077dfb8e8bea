"""Near-duplicate documents: circulant MinHash proposes pairs, full shingle sets confirm them.

One permutation places a text's shingles on a ring, a second one ranks the places.  Turning the ring
by one place gives the next coordinate of the signature, so two permutations serve for all of them.
Texts that agree in a band of coordinates share a bucket.

Texts with equal sets are one node.  In each bucket all nodes are compared with its most central one,
which links a group of copies at one comparison each.  Of the pairs that are then still apart, the
counts from those comparisons and the rarest of their remaining shingles rule out most; all others are
compared too, so no link within a bucket is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.text import mix64, slices, word_hashes, words_of
from tillroll.session import run_dir

#: 20 bands of 5 coordinates find a pair with similarity 0.8 with probability 0.9996, with 0.85 0.99999.
BANDS, BAND_ROWS = 20, 5
RING_BITS = 20
#: Bits of a shingle's hash within a text.
SHINGLE_BITS = 44


@lru_cache(maxsize=1)
def ranks() -> np.ndarray:
    """The second permutation, with its start repeated at the end so that a turned ring is a slice."""
    places = np.random.default_rng(20).permutation(1 << RING_BITS).astype(np.uint32)
    return np.concatenate([places, places[: BANDS * BAND_ROWS]])


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles (hashes of ``width`` words) of all texts, and the offsets of each text's own.

    A text with fewer words is one shingle, and one without words has none.
    """
    words, at = words_of(texts)
    hashes, n = word_hashes(words), np.diff(at)
    text = np.repeat(np.arange(len(texts)), n)
    left = np.repeat(at[1:], n) - np.arange(len(hashes))  # words from here to the text's end
    rolled = mix64(hashes)
    for k in range(1, width):
        inside = np.flatnonzero(left > k)
        rolled[inside] = mix64(rolled[inside] * np.uint64(3) + hashes[inside + k])
    whole = (left >= width) | (left == np.repeat(n, n))
    keys = (text[whole].astype(np.uint64) << np.uint64(SHINGLE_BITS)) | (rolled[whole] >> np.uint64(64 - SHINGLE_BITS))
    keys = np.sort(keys)
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(SHINGLE_BITS))
    return keys & np.uint64((1 << SHINGLE_BITS) - 1), offsets


def signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Signature coordinates (rows) of each non-empty set (columns)."""
    place = (mix64(shingles) >> np.uint64(64 - RING_BITS)).astype(np.int64)
    table = ranks()
    return np.array([np.minimum.reduceat(table[k : k + (1 << RING_BITS)][place], starts) for k in range(BANDS * BAND_ROWS)])


def _signed(part: pa.RecordBatch, width: int) -> pa.RecordBatch:
    sets, at = shingle_sets(part["text"], width)
    size = np.diff(at)
    full = np.flatnonzero(size)
    digest = np.zeros((2, len(size)), np.uint64)
    bands = np.zeros((len(size), BANDS), np.uint64)
    if len(full):
        starts = at[:-1][full]
        digest[0, full] = np.add.reduceat(mix64(sets), starts)
        digest[1, full] = np.add.reduceat(mix64(sets * np.uint64(5) + np.uint64(1)), starts)
        coordinates = signatures(sets, starts).astype(np.uint64)
        for b in range(BANDS):
            key = np.full(len(full), b, np.uint64)
            for row in coordinates[b * BAND_ROWS : (b + 1) * BAND_ROWS]:
                key = mix64(key * np.uint64(7) + row)
            bands[full, b] = key
    listed = pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel().view(np.int64)))
    return pa.RecordBatch.from_arrays(
        [part["doc_id"], pa.array(size.astype(np.int64)), *[pa.array(d.view(np.int64)) for d in digest], listed],
        ["doc_id", "n_shingles", "d1", "d2", "bands"],
    )


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a shingle similarity of at least ``percent`` in 100.

    Columns: ``doc_id``, ``n_shingles`` (distinct runs of ``width`` words, in lower case for A-Z),
    ``component_id`` (the smallest id reachable by links) and ``kept`` (whether that is the row's own).
    Null and empty texts have no shingles and no links.  A row without an id has no component and is
    kept.  Rows that repeat an id are documents of their own with that id.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "near-duplicates")
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield _signed(part, width)

    docs.mapInArrow(sign, "doc_id long, n_shingles long, d1 long, d2 long, bands array<long>").write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    full = signed.where("n_shingles > 0 and doc_id is not null")
    nodes = full.groupBy("d1", "d2").agg(F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands"))
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    spread = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = spread.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    spread.join(shared, "bucket").write.parquet(f"{folder}/buckets")
    members = spark.read.parquet(f"{folder}/buckets")
    # A text that others were copied from is in the large bucket of every band; its copies miss some.
    central = members.groupBy("node").agg(F.sum("n").alias("weight"))
    centres = members.join(central, "node").groupBy("bucket").agg(F.max_by("node", F.struct("weight", -F.col("node"))).alias("centre"))
    members.join(centres, "bucket").select("bucket", "node", "centre").write.parquet(f"{folder}/led")
    led = spark.read.parquet(f"{folder}/led")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found, at = shingle_sets(part["text"], width)
                listed = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(found.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], listed], ["node", "shingles"])

    wanted = led.select(F.col("node").alias("doc_id")).distinct()
    docs.where("text is not null").join(wanted.hint("merge"), "doc_id").dropDuplicates(["doc_id"]).mapInArrow(sets, "node long, shingles array<long>").write.parquet(f"{folder}/sets")
    stored = spark.read.parquet(f"{folder}/sets")

    def compared(pairs: DataFrame, name: str, *more: Column) -> DataFrame:
        """``pairs`` (a, b) with their set sizes and how much the sets have in common."""
        left, right = [stored.select(F.col("node").alias(s), F.col("shingles").alias(f"{s}_set")) for s in "ab"]
        both = pairs.join(left, "a").join(right, "b")
        common = F.size(F.array_intersect("a_set", "b_set")).alias("common")
        both.select("a", "b", common, F.size("a_set").alias("a_size"), F.size("b_set").alias("b_size"), *more).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    linked = f"100L * common >= {percent}L * (a_size + b_size - common)"
    # Two sets are linked if they have at least this in common.
    needed = f"ceil({percent}D * (a.size + b.size) / {100 + percent} - 1e-9)"
    first = compared(led.where("node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct(), "to-centres", F.array_except("a_set", "b_set").alias("own"))
    groups = connected_components(first.where(linked).select("a", "b"))

    # What is left: pairs around one centre that are in different groups.  They have in common at most what
    # the smaller part shares with the centre, and shingles that the centre lacks.  So either the first is
    # enough, or they share some of the second.  A text that needs m of its n such shingles in common with
    # any other one around the centre has a common one among its n - m + 1 rarest, so only those are joined.
    placed = first.select(F.col("b").alias("centre"), F.col("a").alias("node"), "common", F.col("a_size").alias("size"), "own").join(
        groups.select(F.col("id").alias("node"), "component"), "node", "left"
    )
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    main = groups.select(F.col("id").alias("centre"), F.col("component").alias("main"))
    placed.join(main, "centre", "left").withColumn("apart", F.col("component") != F.coalesce("main", "centre")).drop("main").write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    slim = placed.drop("own")
    apart = "a.component != b.component"
    enough = slim.where("apart").alias("a").join(slim.alias("b"), "centre").where(f"{apart} and least(a.common, b.common) >= {needed}")
    smallest = placed.groupBy("centre").agg(F.min("size").alias("smallest"))
    single = placed.withColumn("own", F.explode("own"))
    shared = single.groupBy("centre", "own").agg(F.count("*").alias("n")).where("n > 1")
    kept = slim.columns
    ranked = single.join(shared, ["centre", "own"]).groupBy(kept).agg(F.array_sort(F.collect_list(F.struct("n", "own"))).alias("own"))
    fewest = f"cast(ceil({percent}D * (size + greatest(smallest, {percent}D * size / 100)) / {100 + percent} - 1e-9) as int) - common"
    ranked = ranked.join(smallest, "centre").withColumn("missing", F.expr(f"greatest(1, {fewest})")).where("size(own) >= missing")
    rarest = ranked.select(*kept, F.explode(F.expr("slice(own, 1, size(own) - missing + 1)")).alias("rare")).select(*kept, "rare.own")
    fits = f"{apart} and least(a.size - a.common, b.size - b.common) >= {needed} - least(a.common, b.common)"
    met = rarest.where("apart").alias("a").join(rarest.alias("b"), ["centre", "own"]).where(fits)
    sides = [F.expr("greatest(a.node, b.node)").alias("a"), F.expr("least(a.node, b.node)").alias("b")]
    close = enough.select(*sides).unionAll(met.select(*sides))
    second = compared(close.distinct(), "left-over")
    if second.where(linked).head(1):
        groups = connected_components(first.drop("own").unionAll(second).where(linked).select("a", "b"))

    named = nodes.select("d1", "d2", "node").join(groups.withColumnRenamed("id", "node"), "node", "left").select("d1", "d2", F.coalesce("component", "node").alias("component"))
    return (
        signed.select("doc_id", "n_shingles", *[F.when(F.col("n_shingles") > 0, F.col(d)).alias(d) for d in ("d1", "d2")])
        .join(named, ["d1", "d2"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def deduplicated(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without all but one row of each group of near duplicates; see ``near_duplicates``.

    The row with the smallest id stays.  Of rows alike in id and text one stays.
    """
    found = near_duplicates(documents.select("doc_id", "text"), width, percent)
    gone = found.where(~F.col("kept")).select("doc_id").distinct()
    if documents.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").head(1):
        named = documents.where("doc_id is not null").dropDuplicates(["doc_id", "text"])
        documents = named.unionAll(documents.where("doc_id is null"))
    return documents.join(gone, "doc_id", "left_anti").select(documents.columns)
