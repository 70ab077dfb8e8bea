"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id on an edge (``a``, ``b``).

    Alternates two rounds that only ever link ids to smaller neighbours: large stars (a node's larger
    neighbours move to its smallest one) and small stars (so do its smaller ones), until each component
    is one star.  Minima are taken before rows are shuffled, so a node with very many neighbours is no
    burden.  Every round is written to the shared folder, which cuts the lineage.  Edges with a null
    end or two equal ends are ignored.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")
    edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(f"{folder}/0")
    now, state, round_ = spark.read.parquet(f"{folder}/0"), None, 0
    while True:
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(smallest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        round_ += 1
        moved.select("e.*").where("a != b").distinct().write.parquet(f"{folder}/{round_}")
        now = spark.read.parquet(f"{folder}/{round_}")
        after = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == state:
            break
        state = after
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
