"""Erasing customers on request from everything that the warehouse keeps of them.

Events can lose their customer id on the way.  Such an event belongs to a customer if its session also
has an event that names them.  Other customers' events in the same session stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import models, staging
from tillroll.plans import schedule
from tillroll.plans.store import Store
from tillroll.session import run_dir
from tillroll.sources.warehouse import Warehouse

REPORT_SCHEMA = "table_name string, rows_deleted bigint, rows_kept bigint"


def _with_owner(raw: DataFrame) -> DataFrame:
    """Raw events with the customer and the session that their payload names."""
    owner = F.from_json("payload", "customer_id string, session_id string")
    return raw.select("*", owner["customer_id"].alias("customer_id"), owner["session_id"].alias("session_id"))


def events_of(events: DataFrame, ids: DataFrame, visits: DataFrame, how: str) -> DataFrame:
    """The events of the customers in ``ids`` (``how`` is left_semi) or all others (left_anti).

    ``visits`` holds the ids of the customers' sessions, for events without a customer.
    """
    named = events.where("customer_id is not null").join(ids, "customer_id", how)
    nameless = events.where("customer_id is null").join(visits, "session_id", how)
    return named.unionByName(nameless).select(*events.columns)


def erase(wh: Warehouse, feeds: Store, customer_ids: list[str]) -> list[tuple[str, int, int]]:
    """Rewrite every table of the warehouse without these customers and rebuild the marts.

    Returns the deleted and the kept rows of the raw events, the landed events and the customer
    feed.  Facts older than the raw events go by their customer, refunds by their order.
    """
    spark = wh.spark
    ids = spark.createDataFrame([(i,) for i in customer_ids], "customer_id string").distinct()
    raw, deliveries, shoppers = _with_owner(wh.read("raw_events")), wh.read("deliveries"), wh.read("shoppers")
    folder = run_dir(spark, "erasure")
    raw.select("event_id", "customer_id", "session_id").write.parquet(f"{folder}/owners")  # so that payloads are not parsed for every join
    owners = spark.read.parquet(f"{folder}/owners")
    both = owners.select("customer_id", "session_id").unionAll(deliveries.select("customer_id", "session_id"))
    both.join(ids, "customer_id", "left_semi").where("session_id is not null").select("session_id").distinct().write.parquet(f"{folder}/visits")
    visits = spark.read.parquet(f"{folder}/visits")
    events_of(owners, ids, visits, "left_semi").select("event_id", "session_id").write.parquet(f"{folder}/gone")
    gone = spark.read.parquet(f"{folder}/gone")

    before = {"raw_events": raw.count(), "deliveries": deliveries.count(), "shoppers": shoppers.count()}
    kept_raw = wh.replace("raw_events", events_of(raw, ids, visits, "left_anti").drop("customer_id", "session_id"), day_of="event_time")
    for copies in ("suspect_events", "repeated_ids", "new_sessions"):  # the next run makes them anew from the events that stay
        wh.tables.pop(copies, None)
    wh.replace("deliveries", events_of(deliveries, ids, visits, "left_anti"))
    wh.replace("shoppers", shoppers.join(ids, "customer_id", "left_anti").select(*shoppers.columns))
    wh.replace("customers", wh.read("customers").join(ids, "customer_id", "left_anti").select(*wh.read("customers").columns))

    def without(table: str, event_column: str) -> DataFrame:
        rows = wh.read(table)
        rows = rows.join(gone.select(F.col("event_id").alias(event_column)), event_column, "left_anti")
        return rows.join(ids, "customer_id", "left_anti") if "customer_id" in rows.columns else rows

    old_orders, orders = wh.read("fct_orders"), without("fct_orders", "order_event_id")
    dropped = old_orders.join(orders.select("order_event_id"), "order_event_id", "left_anti").select("order_id")
    for table, rows in {
        "fct_refunds": without("fct_refunds", "refund_event_id").join(dropped, "order_id", "left_anti"),
        "int_order_items": without("int_order_items", "order_event_id"),
        "fct_orders": orders,
    }.items():
        wh.replace(table, rows.select(*wh.read(table).columns))

    # Sessions that lost events are rolled up again from the events that stay.
    sessions = wh.read("int_sessions")
    touched = gone.select("session_id").unionAll(sessions.join(ids, "customer_id", "left_semi").select("session_id")).distinct()
    left = models.sessions(staging.stg_events(kept_raw).join(touched, "session_id", "left_semi"))
    wh.replace("int_sessions", sessions.join(touched, "session_id", "left_anti").select(*sessions.columns).unionByName(left.select(*sessions.columns)))
    schedule.rebuild_marts(wh, feeds, schedule.cursor(wh))
    return [(t, n - (kept := wh.read(t).count()), kept) for t, n in before.items()]


def erase_customers(spark: SparkSession, tables_dir: str, customer_ids: tuple[str, ...] = ("c9990000001",)) -> DataFrame:
    """Erase customers from a warehouse over the folder's tables; deleted and kept rows per source table."""
    feeds = Store(spark, tables_dir)
    wh = schedule.open_store(spark, run_dir(spark, "store"), feeds)
    for table in ("deliveries", "shoppers"):
        wh.attach(table, f"{tables_dir.rstrip('/')}/{table}.parquet")
    report = erase(wh, feeds, list(customer_ids))
    wh.commit()
    return spark.createDataFrame(report, REPORT_SCHEMA)
