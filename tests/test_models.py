"""Core models against their reference SQL, on the small folder and on the odd rows."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck, rows_of, sql_rows
from tillroll.operators import models, quality, staging
from tillroll.plans.store import Store


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_sessions(spark, tables):
    got = models.sessions(Store(spark, tables).stg)
    cols = got.columns
    assert_same(rows_of(got, cols), sql_rows(duck(tables), models.SESSIONS_SQL, cols))


def test_fct_orders(spark, tables):
    got = Store(spark, tables).orders
    cols = [c for c in got.columns if c != "_published_at"]
    assert_same(rows_of(got, cols), sql_rows(duck(tables), models.FCT_ORDERS_SQL, cols))


def test_fct_refunds(spark, tables):
    got = Store(spark, tables).refunds
    cols = [c for c in got.columns if c != "_published_at"]
    assert_same(rows_of(got, cols), sql_rows(duck(tables), models.FCT_REFUNDS_SQL, cols))


def test_sessions_keyed_once(spark, tables):
    s = Store(spark, tables).sessions
    assert s.count() == s.select("session_id").distinct().count()


def test_staging_reads_drifted_amounts_as_null(spark):
    # Made-up payloads for the test: a drifted amount, a number and a malformed payload.
    raw = spark.createDataFrame(
        [
            ("e1", "order_placed", "2026-03-01 10:00:00", None, "b", "2026-03-01 10:01:00", '{"amount":"USD 42.00","order_id":"o1"}'),
            ("e2", "order_placed", "2026-03-01 10:00:00", None, "b", "2026-03-01 10:01:00", '{"amount":42.5,"order_id":"o2","quantity":1.0}'),
            ("e3", "page_view", "2026-03-01 10:00:00", None, "b", "2026-03-01 10:01:00", "{not json"),
        ],
        "event_id string, event_type string, event_time string, sent_at string, batch_id string, loaded_at string, payload string",
    ).selectExpr("event_id", "event_type", "cast(event_time as timestamp) event_time", "cast(sent_at as timestamp) sent_at",
                 "batch_id", "cast(loaded_at as timestamp) loaded_at", "payload")
    got = {r["event_id"]: r for r in staging.stg_events(raw).collect()}
    assert got["e1"]["amount"] is None and got["e1"]["order_id"] == "o1"
    assert float(got["e2"]["amount"]) == 42.5 and got["e2"]["quantity"] == 1
    assert got["e3"]["order_id"] is None


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_each_payload_is_parsed_once(spark, small):
    stg = staging.stg_events(spark.read.parquet(f"{small}/raw_events.parquet"))
    assert optimized(models.sessions(stg)).count("from_json(") == 1
    tests = [t for t in quality.MODEL_TESTS if t.model == "stg_events"]
    assert optimized(quality.model_test_suite({"stg_events": stg}, tests)).count("from_json(") == 1


def test_column_tests_count_values_and_rows(spark):
    rows = spark.createDataFrame([("a", "x"), ("a", "y"), ("a", "y"), (None, "ok"), ("b", None)], "id string, kind string")
    tests = [
        quality.ModelTest("kinds", "m", "accepted_values", "kind", values=("ok",)), quality.ModelTest("ids", "m", "unique", "id", "error"),
        quality.ModelTest("no_null", "m", "not_null", "id"), quality.ModelTest("ids_known", "m", "accepted_values", "id", values=("a", "b")),
    ]
    got = [(r["check_name"], r["failures"], r["status"]) for r in quality.model_test_suite({"m": rows}, tests).collect()]
    assert got == [("dbt.kinds", 2, "warn"), ("dbt.ids", 1, "fail"), ("dbt.no_null", 1, "warn"), ("dbt.ids_known", 0, "pass")]
