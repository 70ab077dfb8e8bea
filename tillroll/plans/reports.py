"""Dashboard and run-health jobs over the marts and the run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import local_day
from tillroll.operators import reports, runs
from tillroll.operators.staging import payload_text
from tillroll.plans.store import DEFAULT_AS_OF, Store


def revenue_series(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily revenue up to the local current day."""
    s = Store(spark, tables_dir)
    return reports.revenue_series(s.daily_revenue, as_of, s.tz)


def funnel_by_device(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Funnel totals per device over trailing days."""
    s = Store(spark, tables_dir)
    return reports.funnel_by_device(s.funnel, as_of, days, s.tz)


def daily_conversion(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily conversion across devices."""
    s = Store(spark, tables_dir)
    return reports.daily_conversion(s.funnel, as_of, s.tz)


def funnel_steps(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Five funnel stages with step rates."""
    s = Store(spark, tables_dir)
    return reports.funnel_steps(reports.funnel_by_device(s.funnel, as_of, days, s.tz))


def kpi_period_over_period(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Headline KPIs, last seven rows against the seven before."""
    s = Store(spark, tables_dir)
    return reports.kpi_period_over_period(
        reports.revenue_series(s.daily_revenue, as_of, s.tz), reports.daily_conversion(s.funnel, as_of, s.tz)
    )


def cohort_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort cells for display."""
    return reports.cohort_cells(Store(spark, tables_dir).cohorts)


def cohort_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort matrix with one rate per week."""
    return reports.cohort_matrix(reports.cohort_cells(Store(spark, tables_dir).cohorts))


def product_leaderboard(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    """Top products by revenue rank."""
    return reports.product_leaderboard(Store(spark, tables_dir).top_products, n)


def refunds_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund totals per category."""
    return reports.refunds_by_category(Store(spark, tables_dir).refund_rate)


def _runs(spark, tables_dir):
    s = Store(spark, tables_dir)
    return s, s.table("run_log"), s.table("check_results")


def run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and check tallies per run."""
    _, r, c = _runs(spark, tables_dir)
    return runs.run_status(r, c)


def run_history(spark: SparkSession, tables_dir: str, n: int = 60) -> DataFrame:
    """Latest runs for the health page."""
    _, r, c = _runs(spark, tables_dir)
    return runs.run_history(r, c, n)


def health_summary(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One-row health summary."""
    s, r, c = _runs(spark, tables_dir)
    return runs.health_summary(r, c, s.table("cursors"), as_of)


def check_stats(spark: SparkSession, tables_dir: str, last_runs: int = 200) -> DataFrame:
    """Per-check failure statistics over the latest runs."""
    _, r, c = _runs(spark, tables_dir)
    return runs.check_stats(r, c, last_runs)


def score_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which detectors caught each injected fault."""
    s, _, c = _runs(spark, tables_dir)
    return runs.score_anomalies(s.table("fault_log"), c).select("id", "run_id", "anomaly_type", "detected", "detected_by")


def anomaly_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Injected faults with trigger and detection."""
    s, r, c = _runs(spark, tables_dir)
    return runs.anomaly_log(s.table("fault_log"), r, c)


def detection_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caught faults per type and overall."""
    s, r, c = _runs(spark, tables_dir)
    return runs.detection_rate(runs.anomaly_log(s.table("fault_log"), r, c))


def false_positives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean scheduled runs with failed checks."""
    s, r, c = _runs(spark, tables_dir)
    return runs.false_positives(r, c, s.table("fault_log"))


def approx_publish_latency(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate load latency percentiles per batch over the whole raw table.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    backfill batch (a tenth of all rows) is combined map-side like any other.
    """
    raw = Store(spark, tables_dir).raw
    lat = (F.unix_micros("loaded_at") - F.unix_micros("event_time")) / 1e6
    return raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx(lat, 0.5, accuracy).alias("latency_p50_s"),
        F.percentile_approx(lat, 0.95, accuracy).alias("latency_p95_s"),
    )


def approx_daily_customers(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per local day (HyperLogLog++ sketches, merged map-side)."""
    s = Store(spark, tables_dir)
    cust = payload_text(F.try_parse_json("payload"), "customer_id")
    ev = s.raw.select(local_day("event_time", s.tz).alias("day"), cust.alias("customer_id"))
    per_day = ev.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("customer_id").alias("_with_customer"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
    )
    return per_day.filter(F.col("_with_customer") > 0).select("day", "events", "approx_customers")
