"""Small DataFrame helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def beside(row: DataFrame, *others: DataFrame) -> DataFrame:
    """Columns of one-row results side by side, on ``row``'s single row.

    Each other result becomes one scalar subquery holding its row as a struct,
    so no join is planned; every input must be a global aggregate (one row).
    """
    cols = [F.col(c) for c in row.columns]
    extra = []
    for i, other in enumerate(others):
        packed = f"_beside{i}"
        cols.append(other.select(F.struct(*other.columns)).scalar().alias(packed))
        extra += [F.col(f"{packed}.{c}").alias(c) for c in other.columns]
    return row.select(*cols).select(*[F.col(c) for c in row.columns], *extra)


def values_in_order(df: DataFrame, column: str, descending: bool = False, ranges: int = 200) -> DataFrame:
    """Each distinct non-null value of ``column`` with ``n``, its rows, and ``before``, the rows of all values that come first.

    Rows are counted per value and per range of values.  Only values of one range are ever sorted
    together, and the ranges' totals are few enough to travel with every row.
    """
    values = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    bounds = values.agg(F.percentile_approx(column, [i / ranges for i in range(1, ranges)])).scalar()
    passed = F.filter("_bounds", lambda b: b > F.col(column) if descending else b < F.col(column))
    ranged = values.withColumn("_bounds", bounds).withColumn("_range", F.size(passed)).drop("_bounds")
    per_range = ranged.groupBy("_range").agg(F.sum("n").alias("n"))
    totals = per_range.agg(F.collect_list(F.struct("_range", "n"))).scalar()
    order = F.desc(column) if descending else F.asc(column)
    inside = F.sum("n").over(Window.partitionBy("_range").orderBy(order)) - F.col("n")
    earlier = F.aggregate(F.filter("_totals", lambda t: t["_range"] < F.col("_range")), F.lit(0).cast("bigint"), lambda total, t: total + t["n"])
    return ranged.withColumn("_totals", totals).select(column, "n", (inside + earlier).alias("before"))
