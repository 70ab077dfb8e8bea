"""Dashboard reports over the marts: series, funnels, KPIs, cohorts, leaderboards.

Every report reads a mart, which is already one row per day, device, cohort
cell or product, so these plans are small.  Ordered outputs use a total order
so a limit always returns the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import local_day
from tillroll.functions.vocab import LOCAL_TZ, MONEY
from tillroll.operators.quality import FUNNEL_STAGES
from tillroll.functions.frames import beside


def local_today(as_of, tz: str = LOCAL_TZ):
    """The business-day date of ``as_of``."""
    return local_day(F.lit(as_of).cast("timestamp"), tz)


def _rate(num, den):
    return (num.cast("double") / F.greatest(F.lit(1), den).cast("double")).alias("conversion")


def revenue_series(daily: DataFrame, as_of, tz: str = LOCAL_TZ) -> DataFrame:
    """Daily revenue up to the local current day (partial), oldest first; money as doubles."""
    return (
        daily.filter(F.col("day") <= local_today(as_of, tz))
        .select(
            "day", "orders",
            F.col("gross_revenue").cast("double").alias("gross_revenue"),
            F.col("net_revenue").cast("double").alias("net_revenue"),
            F.col("refunded_amount").cast("double").alias("refunded_amount"),
            F.col("avg_order_value").cast("double").alias("avg_order_value"),
            "first_orders",
        )
        .orderBy("day")
    )


def funnel_by_device(funnel: DataFrame, as_of, days: int = 30, tz: str = LOCAL_TZ) -> DataFrame:
    """Stage totals per device over the trailing ``days`` local days, most sessions first."""
    today = local_today(as_of, tz)
    window = (F.col("day") > F.date_sub(today, days)) & (F.col("day") <= today)
    agg = funnel.filter(window).groupBy("device").agg(
        *[F.sum(s).cast("bigint").alias(s) for s in FUNNEL_STAGES]
    )
    return agg.select("device", *FUNNEL_STAGES, _rate(F.col("order_sessions"), F.col("sessions"))).orderBy(
        F.desc("sessions"), F.asc_nulls_last("device")
    )


def daily_conversion(funnel: DataFrame, as_of, tz: str = LOCAL_TZ) -> DataFrame:
    """Sessions, ordering sessions and their rate per day across devices, oldest first."""
    agg = funnel.filter(F.col("day") <= local_today(as_of, tz)).groupBy("day").agg(
        F.sum("sessions").cast("bigint").alias("sessions"),
        F.sum("order_sessions").cast("bigint").alias("order_sessions"),
    )
    return agg.select("day", "sessions", "order_sessions", _rate(F.col("order_sessions"), F.col("sessions"))).orderBy("day")


def funnel_steps(by_device: DataFrame) -> DataFrame:
    """Five stage totals with the rate from the stage before; unpivoted from one aggregate."""
    totals = by_device.agg(*[F.coalesce(F.sum(s), F.lit(0)).cast("bigint").alias(s) for s in FUNNEL_STAGES])
    cells = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(s).alias("stage"), F.col(s).alias("value"),
                 (F.col(s).cast("double") / F.greatest(F.lit(1), F.col(FUNNEL_STAGES[i - 1])).cast("double")
                  if i > 0 else F.lit(None).cast("double")).alias("step_rate"))
        for i, s in enumerate(FUNNEL_STAGES)
    ])
    return totals.select(F.inline(cells)).select(
        F.col("position").cast("int").alias("position"), "stage", "value", "step_rate"
    )


def _last_rows(df: DataFrame, n: int = 7) -> DataFrame:
    """Tag each of the last ``2 n`` rows by day as current (newest ``n``) or previous.

    ``orderBy(desc).limit`` is a top-k, so only ``2 n`` rows ever reach one task.
    """
    top = df.orderBy(F.desc("day")).limit(2 * n)
    rn = F.row_number().over(Window.orderBy(F.desc("day")))
    return top.withColumn("_cur", rn <= n)


def kpi_period_over_period(series: DataFrame, conversion: DataFrame, n: int = 7) -> DataFrame:
    """Gross revenue, orders, order value, conversion and refunds: last ``n`` rows against the ``n`` before."""
    s = _last_rows(series, n).agg(
        *[F.coalesce(F.sum(F.when(F.col("_cur") == flag, F.col(c))), F.lit(0)).cast("double").alias(f"{c}_{tag}")
          for c in ["gross_revenue", "orders", "refunded_amount"] for flag, tag in [(True, "cur"), (False, "prev")]]
    )
    c = _last_rows(conversion, n).agg(
        *[F.coalesce(F.sum(F.when(F.col("_cur") == flag, F.col(k))), F.lit(0)).cast("double").alias(f"{k}_{tag}")
          for k in ["sessions", "order_sessions"] for flag, tag in [(True, "cur"), (False, "prev")]]
    )
    both = beside(s, c)

    def metric(name, cur, prev, invert=False):
        delta = F.when(prev != 0, (cur - prev) / prev)
        good = F.when(delta.isNull() | (delta == 0), F.lit(None).cast("boolean")).otherwise(
            (delta < 0) if invert else (delta > 0)
        )
        return F.struct(F.lit(name).alias("metric"), cur.alias("current"), prev.alias("previous"),
                        delta.alias("delta"), good.alias("good"))

    col = F.col

    def aov(tag):
        return col(f"gross_revenue_{tag}") / F.greatest(F.lit(1.0), col(f"orders_{tag}"))

    def conv(tag):
        return col(f"order_sessions_{tag}") / F.greatest(F.lit(1.0), col(f"sessions_{tag}"))

    return both.select(F.inline(F.array(
        metric("gross_revenue", col("gross_revenue_cur"), col("gross_revenue_prev")),
        metric("orders", col("orders_cur"), col("orders_prev")),
        metric("avg_order_value", aov("cur"), aov("prev")),
        metric("conversion", conv("cur"), conv("prev")),
        metric("refunded_amount", col("refunded_amount_cur"), col("refunded_amount_prev"), invert=True),
    )))


def cohort_cells(cohorts: DataFrame) -> DataFrame:
    """Cohort cells from week 0 on, by cohort and week."""
    return cohorts.filter(F.col("week_number") >= 0).orderBy("cohort_week", "week_number")


def cohort_matrix(cells: DataFrame) -> DataFrame:
    """One row per cohort: its size and an array of rates for weeks 0..W, null where absent.

    Cells are grouped per cohort into a sorted array of (week, rate); the array is
    bounded by the number of weeks, not by data volume.  W is a scalar subquery.
    """
    w = cells.agg(F.max("week_number")).scalar()
    grouped = cells.groupBy("cohort_week").agg(
        F.max("cohort_size").alias("cohort_size"),
        F.map_from_entries(F.collect_list(F.struct("week_number", "retention_rate"))).alias("_m"),
    )
    weeks = F.sequence(F.lit(0), F.col("_w"))
    return grouped.withColumn("_w", w).select(
        "cohort_week", F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.transform(weeks, lambda i: F.element_at(F.col("_m"), i)).cast("array<double>").alias("rates"),
    ).orderBy("cohort_week")


def product_leaderboard(top: DataFrame, n: int = 15) -> DataFrame:
    """The first ``n`` products by revenue rank, ties broken by product id."""
    return top.orderBy("revenue_rank", "product_id").limit(n)


def refunds_by_category(refund_rate: DataFrame) -> DataFrame:
    """Refund totals per category over all weeks: All first, then by unrounded refund rate."""
    agg = refund_rate.groupBy("category").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("refunded_orders").cast("bigint").alias("refunded_orders"),
        F.sum("refunded_amount").cast(MONEY).alias("refunded_amount"),
    )
    rate = F.try_divide(F.col("refunded_orders").cast("double"), F.nullif(F.col("orders"), F.lit(0)).cast("double"))
    return agg.select("category", "orders", "refunded_orders", rate.alias("refund_rate"), "refunded_amount").orderBy(
        (F.col("category") != "All"), F.desc_nulls_last("refund_rate"), "category"
    )
