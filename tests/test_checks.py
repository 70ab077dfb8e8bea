"""Raw checks, injected faults and window loads on small made-up batches with known results."""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from tillroll.functions.vocab import CONTRACT_COLUMNS
from tillroll.operators import ingest, quality
from tillroll.plans.loading import load_batch, load_window, open_warehouse, start_dimensions
from tillroll.plans.store import Store

NOON = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)


def batch(spark, small, changed: str | None = None, value=None, share: float = 0.0, n: int = 200):
    """A clean batch of ``n`` events, every fourth an order, with one column changed on a share of its rows."""
    schema = spark.read.parquet(f"{small}/deliveries.parquet").schema
    rows = []
    for i in range(n):
        order = i % 4 == 0
        row = {"event_id": f"e{i:04d}", "event_type": "order_placed" if order else "page_view", "event_time": NOON, "sent_at": NOON + timedelta(seconds=2),
               "customer_id": f"c{i % 9}", "session_id": f"s{i % 20}", "amount": 20.0 if order else None, "order_id": f"o{i}" if order else None, "delivered_at": NOON}
        if changed and i < share * n:
            row[changed] = value
        rows.append(tuple(row.get(f.name) for f in schema.fields))
    return spark.createDataFrame(rows, schema)


def failed(batch_rows, baseline_rows: float = 0.0) -> set[str]:
    baseline = batch_rows.sparkSession.range(1).select(F.lit(baseline_rows).alias("baseline_rows"))
    return {r["check_name"] for r in quality.raw_batch_checks(batch_rows, baseline).collect() if not r["success"]}


@pytest.mark.parametrize(
    ("column", "value", "most", "check"),
    [
        ("event_id", None, 0.0, "raw.event_id_not_null"),
        ("event_id", "same", 0.05, "raw.event_id_uniqueness"),
        ("event_type", "Page_View", 0.0, "raw.event_type_allowed"),
        ("customer_id", None, 0.02, "raw.customer_id_not_null"),
        ("amount", 2500.01, 0.0, "raw.order_amount_range"),
        ("amount", None, 0.0, "raw.order_amount_not_null"),
        ("event_time", NOON + timedelta(seconds=303), 0.0, "raw.no_future_events"),
        ("event_time", NOON - timedelta(hours=25), 0.005, "raw.delivery_lag_within_sla"),
    ],
)
def test_each_raw_check_fails_beyond_its_share(spark, small, column, value, most, check):
    def landed(share):
        return batch(spark, small, column, value, share).select(*CONTRACT_COLUMNS)

    assert check not in failed(landed(most))
    assert check in failed(landed(most + 0.02))


def test_checks_of_columns_volume_and_empty_batches(spark, small):
    clean = batch(spark, small).select(*CONTRACT_COLUMNS)
    assert failed(clean) == set()
    assert failed(clean.withColumn("coupon_code", F.lit("X"))) == {"raw.contract_columns"}
    assert failed(clean.drop("amount")) == {"raw.contract_columns", "raw.amount_present"}
    assert failed(clean.withColumn("amount", F.lit("USD 1.00"))) == {"raw.amount_numeric_type"}
    assert failed(clean, 575) == {"raw.volume_vs_baseline"} and failed(clean, 574) == set()  # 35 % of 575 is over 201
    empty = quality.raw_batch_checks(clean.limit(0), None).collect()
    assert [r["check_name"] for r in empty] == ["raw.contract_columns"]


def u(tag: str, key: str | None) -> float:
    return 1.0 if key is None else int(hashlib.md5(f"2024:{tag}:{key}".encode()).hexdigest()[:8], 16) % 10000 / 10000


def test_a_window_is_loaded_once(spark, small):
    s = Store(spark, small)
    batch_id = ingest.window_counts(s.table("deliveries")).orderBy(F.desc("rows")).first()["batch_id"]
    start, end = ingest.window_of(batch_id)
    window = ingest.delivery_window(s.table("deliveries"), start, end).toPandas()
    known = set(s.raw.select("event_id").toPandas()["event_id"])
    new = set(window.dropna(subset=["event_id", "event_type", "event_time"])["event_id"]) - known
    report = load_batch(spark, small, batch_id).first()
    assert tuple(report) == (batch_id, len(window), len(new), len(window) - len(new)) and new

    wh = open_warehouse(s)
    start_dimensions(wh, s, start)
    load_window(wh, s, batch_id)
    loaded = {t: rows_of(wh.read(t)) for t in ("raw_events", "customers", "products", "cursors")}
    assert load_window(wh, s, batch_id)["rows_inserted"] == 0
    assert {t: rows_of(wh.read(t)) for t in loaded} == loaded
    assert wh.read("cursors").where("name = 'events'").first()["value"] == max(end.replace(tzinfo=None), s.table("cursors").where("name = 'events'").first()["value"])
