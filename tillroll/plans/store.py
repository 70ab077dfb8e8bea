"""The store's model graph over one folder of tables.

``Store`` reads the landed feeds and the raw table from a folder and exposes
each model as a lazy DataFrame built from the ones below it.  Models that
several marts share are the same DataFrame objects, so a plan that uses a
model twice reuses its exchange instead of recomputing it.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.vocab import LOCAL_TZ
from tillroll.operators import marts, models, staging
from tillroll.session import prepare
from tillroll.sources.tables import read_table
from tillroll.sources.warehouse import Warehouse

# Publication time of the facts and "now" of trailing windows when none is given.
DEFAULT_AS_OF = datetime(2026, 4, 5, tzinfo=timezone.utc)


class Store:
    def __init__(self, spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF, tz: str = LOCAL_TZ):
        self.spark = prepare(spark)
        self.dir = tables_dir
        self.as_of = as_of
        self.tz = tz

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)

    @cached_property
    def warehouse(self) -> Warehouse:
        """Where this store's published models are written (under the shared folder)."""
        return Warehouse.create(self.spark, "models")

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a model as a table and return it read back."""
        return self.warehouse.replace(name, df)

    @cached_property
    def models(self) -> dict[str, DataFrame]:
        """Every model by the name its tests use."""
        return {
            "raw_events": self.raw, "stg_events": self.stg, "stg_customers": self.customers,
            "stg_products": self.products, "int_sessions": self.sessions, "int_order_items": self.items,
            "fct_orders": self.orders, "fct_refunds": self.refunds, "dim_customers": self.dim_customers,
            "dim_products": self.dim_products, "mart_daily_revenue": self.daily_revenue,
            "mart_conversion_funnel": self.funnel, "mart_cohort_retention": self.cohorts,
            "mart_top_products": self.top_products, "mart_refund_rate": self.refund_rate,
        }

    @cached_property
    def raw(self) -> DataFrame:
        return self.table("raw_events")

    @cached_property
    def stg(self) -> DataFrame:
        return staging.stg_events(self.raw)

    @cached_property
    def customers(self) -> DataFrame:
        return models.upsert_customers(self.table("shoppers"))

    @cached_property
    def products(self) -> DataFrame:
        return models.upsert_products(self.table("catalog"))

    @cached_property
    def dim_products(self) -> DataFrame:
        return models.dim_products(self.products)

    @cached_property
    def orders(self) -> DataFrame:
        return models.fct_orders(self.stg, self.as_of)

    @cached_property
    def refunds(self) -> DataFrame:
        return models.fct_refunds(self.stg, self.as_of)

    @cached_property
    def sessions(self) -> DataFrame:
        return models.sessions(self.stg)

    @cached_property
    def items(self) -> DataFrame:
        return staging.order_items(self.stg)

    @cached_property
    def activity(self) -> DataFrame:
        return models.customer_activity(self.sessions, self.tz)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return models.dim_customers(self.customers, self.sessions, self.orders)

    @cached_property
    def daily_revenue(self) -> DataFrame:
        return marts.daily_revenue(self.orders, self.refunds, self.customers, self.tz)

    @cached_property
    def funnel(self) -> DataFrame:
        return marts.conversion_funnel(self.sessions, self.tz)

    @cached_property
    def cohorts(self) -> DataFrame:
        return marts.cohort_retention(self.activity)

    @cached_property
    def top_products(self) -> DataFrame:
        return marts.top_products(self.items, self.orders, self.dim_products, self.as_of)

    @cached_property
    def refund_rate(self) -> DataFrame:
        return marts.refund_rate(self.orders, self.refunds, self.items, self.dim_products, self.tz)

    @cached_property
    def basket_totals(self) -> DataFrame:
        return marts.basket_totals(self.items, self.table("promotions"), self.tz)
