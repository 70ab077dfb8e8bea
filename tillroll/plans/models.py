"""Model and mart jobs: each takes a session and the folder of the store's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.models import rejected_products
from tillroll.plans.store import Store


def stg_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed view of the raw events."""
    return Store(spark, tables_dir).stg


def order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order line."""
    return Store(spark, tables_dir).items


def fct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order facts, latest-loaded event per order id."""
    store = Store(spark, tables_dir)
    return store.publish("fct_orders", store.orders)


def fct_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund facts, one per refund event."""
    store = Store(spark, tables_dir)
    return store.publish("fct_refunds", store.refunds)


def sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session rollup."""
    store = Store(spark, tables_dir)
    return store.publish("sessions", store.sessions)


def customer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly activity per customer."""
    store = Store(spark, tables_dir)
    return store.publish("customer_activity", store.activity)


def upsert_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customer table from the landed customer feed."""
    store = Store(spark, tables_dir)
    return store.publish("upsert_customers", store.customers)


def upsert_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current product table from the landed product feed."""
    store = Store(spark, tables_dir)
    store.publish("rejected_products", rejected_products(store.table("catalog")))
    return store.publish("upsert_products", store.products)


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension."""
    return Store(spark, tables_dir).dim_products


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension."""
    store = Store(spark, tables_dir)
    return store.publish("dim_customers", store.dim_customers)


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue mart."""
    store = Store(spark, tables_dir)
    return store.publish("daily_revenue", store.daily_revenue)


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion funnel mart."""
    store = Store(spark, tables_dir)
    return store.publish("conversion_funnel", store.funnel)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort retention mart."""
    store = Store(spark, tables_dir)
    return store.publish("cohort_retention", store.cohorts)


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product sales mart."""
    store = Store(spark, tables_dir)
    return store.publish("top_products", store.top_products)


def refund_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund mart."""
    store = Store(spark, tables_dir)
    return store.publish("refund_rate", store.refund_rate)


def basket_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order pricing from lines and the promotion calendar."""
    return Store(spark, tables_dir).basket_totals
