"""Model builds with their tests, and the keyed merges of incremental upkeep."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import rows_of
from tillroll.operators import incremental, models, staging
from tillroll.plans import upkeep
from tillroll.plans.store import Store
from tillroll.plans.upkeep import build_all
from tillroll.sources.warehouse import Warehouse


def test_failed_error_test_skips_models_below(spark, small):
    s = Store(spark, small)
    raw = s.raw
    # Repeat a few raw rows so the staged event id is no longer unique (an error test).
    s.__dict__["raw"] = raw.unionByName(raw.orderBy("event_id").limit(3))
    statuses = {r[1]: r[2] for r in build_all(s, Warehouse.create(spark, "test-build"))[0]}
    assert statuses["stg_events"] == "failed"
    below = {"int_sessions", "int_order_items", "fct_orders", "fct_refunds", "dim_customers",
             "mart_daily_revenue", "mart_conversion_funnel", "mart_cohort_retention", "mart_top_products", "mart_refund_rate"}
    assert all(statuses[m] == "skipped" for m in below)
    assert statuses["dim_products"] == "built" and statuses["stg_customers"] == "built"


def test_incremental_equals_full_rebuild(spark, small):
    stg = staging.stg_events(spark.read.parquet(f"{small}/raw_events.parquet"))
    cut = stg.agg(F.percentile_approx("loaded_at", 0.6)).first()[0]
    early = stg.filter(F.col("loaded_at") <= F.lit(cut))
    orders = incremental.incremental_orders(stg, models.fct_orders(early, "2026-04-05"), "2026-04-05")
    sessions = incremental.incremental_sessions(stg, models.sessions(early))
    cols = ["order_id", "order_event_id", "amount", "_source_loaded_at"]
    assert rows_of(orders, cols) == rows_of(models.fct_orders(stg, "2026-04-05"), cols)
    assert rows_of(sessions) == rows_of(models.sessions(stg).select(*sessions.columns))


def test_retention_takes_check_results_along_with_their_run(spark):
    wh = Warehouse.create(spark, "retention-test")
    wh.replace("run_log", spark.sql("select 1L run_id, timestamp'2026-01-01' started_at union all select 2L, timestamp'2026-06-01'"))
    wh.replace("check_results", spark.sql("select explode(array(1L, 1L, 2L)) run_id, 'c' check_name"))
    wh.replace("int_sessions", spark.sql("select timestamp'2025-06-01' session_start union all select timestamp'2026-06-01'"))
    report = upkeep.retention_pass(wh, "2026-06-10")
    assert {r[0]: r[2] for r in report} == {"int_sessions": 1, "run_log": 1}
    assert [r["run_id"] for r in wh.read("check_results").collect()] == [2]
