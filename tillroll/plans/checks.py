"""Quality jobs: raw batch suite, model tests, mart checks, reconciliation, freshness."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import ingest, quality
from tillroll.plans.store import Store
from tillroll.plans.graph import publish_models

RECON_BATCH = "20260315T120000Z"
CHECK_BATCH = "20260329T003000Z"
FRESHNESS_AS_OF = datetime(2026, 3, 29, 0, 30, tzinfo=timezone.utc)


def landed_window(store: Store, batch_id: str) -> DataFrame:
    """One delivery window's rows with the columns they are landed with."""
    start, end = ingest.window_of(batch_id)
    return quality.landed_batch(ingest.delivery_window(store.table("deliveries"), start, end))


def batch_suite(store: Store, batch_id: str, batch: DataFrame | None = None) -> DataFrame:
    """The raw suite of one window, its volume baseline taken from the raw table."""
    start, end = ingest.window_of(batch_id)
    batch = landed_window(store, batch_id) if batch is None else batch
    return quality.raw_batch_checks(batch, quality.volume_baseline(store.raw, start, end))


def raw_batch_checks(spark: SparkSession, tables_dir: str, batch_id: str = CHECK_BATCH) -> DataFrame:
    """Raw checks of one landed window before loading, as stored in the results table."""
    s = Store(spark, tables_dir)
    return s.warehouse.append("check_results", batch_suite(s, batch_id)).select("suite", "check_name", "severity", "success")


def volume_baseline(spark: SparkSession, tables_dir: str, start=datetime(2026, 3, 29, tzinfo=timezone.utc),
                    end=datetime(2026, 3, 29, 0, 30, tzinfo=timezone.utc)) -> DataFrame:
    """Seasonal volume baseline of one window."""
    return quality.volume_baseline(Store(spark, tables_dir).raw, start, end)


def source_freshness(spark: SparkSession, tables_dir: str, as_of=FRESHNESS_AS_OF) -> DataFrame:
    """Freshness of the raw table before a load."""
    return quality.source_freshness(Store(spark, tables_dir).raw, as_of)


def assert_unique(spark: SparkSession, tables_dir: str, table: str = "shoppers", column: str = "customer_id") -> DataFrame:
    """Repeated non-null values of a column."""
    return quality.assert_unique(Store(spark, tables_dir).table(table), column)


def assert_not_null(spark: SparkSession, tables_dir: str, table: str = "deliveries", column: str = "customer_id") -> DataFrame:
    """Null count of a column."""
    return quality.assert_not_null(Store(spark, tables_dir).table(table), column, table)


def assert_accepted_values(spark: SparkSession, tables_dir: str, table: str = "deliveries", column: str = "device",
                           values: tuple[str, ...] = ("mobile", "desktop", "tablet")) -> DataFrame:
    """Values of a column outside an allowed list."""
    return quality.assert_accepted_values(Store(spark, tables_dir).table(table), column, list(values))


def assert_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order line products missing from the product dimension."""
    store = Store(spark, tables_dir)
    return quality.assert_relationships(store.items, "product_id", store.dim_products, "product_id")


def assert_funnel_monotonic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel rows where a later stage exceeds an earlier one."""
    return quality.assert_funnel_monotonic(Store(spark, tables_dir).funnel)


def unexpected_sample(spark: SparkSession, tables_dir: str, n: int = quality.SAMPLE_SIZE) -> DataFrame:
    """A bounded sample of landed rows with an unknown event type."""
    rule, value = quality.event_type_rule()
    return quality.unexpected_sample(Store(spark, tables_dir).table("deliveries"), rule, value, n)


def model_test_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All model tests as check rows, run over the models as written tables (each model is
    computed once instead of once per test that reads it)."""
    s = Store(spark, tables_dir)
    return quality.model_test_suite(publish_models(s, s.warehouse))


def mart_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four post-build mart checks."""
    s = Store(spark, tables_dir)
    return quality.mart_checks(s.daily_revenue, s.funnel, s.cohorts)


def recon_revenue_gap(spark: SparkSession, tables_dir: str, batch_id: str = RECON_BATCH) -> DataFrame:
    """Lenient raw revenue of a batch against its order facts."""
    s = Store(spark, tables_dir)
    return quality.recon_revenue_gap(s.raw, s.orders, batch_id)


def recon_orders_published(spark: SparkSession, tables_dir: str, batch_id: str = RECON_BATCH) -> DataFrame:
    """Raw order events of a batch missing from the facts."""
    s = Store(spark, tables_dir)
    return quality.recon_orders_published(s.raw, s.orders, batch_id)


def recon_daily_vs_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue mart against the order facts."""
    s = Store(spark, tables_dir)
    return quality.recon_daily_vs_facts(s.daily_revenue, s.orders)


def mart_suite(spark: SparkSession, tables_dir: str, batch_id: str = RECON_BATCH, run_id: int = 1) -> DataFrame:
    """The seven post-build checks, appended to the run's check results."""
    s = Store(spark, tables_dir)
    suite = quality.mart_suite(s.daily_revenue, s.funnel, s.cohorts, s.raw, s.orders, batch_id)
    s.warehouse.append("check_results", suite.withColumn("run_id", F.lit(run_id).cast("bigint")))
    return s.warehouse.read("check_results").select("position", "suite", "check_name", "severity", "success")
