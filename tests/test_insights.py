"""Channel credit, product pairs and payload drift against DuckDB and small made-up rows."""

from __future__ import annotations

import pytest

from conftest import duck
from tillroll.operators import drift, journeys
from tillroll.plans.store import Store

CREDIT = ["channel", "first_touch_orders", "last_touch_orders", "shared_orders", "shared_revenue"]
FIELDS = ["field", "json_type", "rows", "batches", "first_batch", "last_batch"]


def test_sessions_lead_to_the_next_order_only(spark):
    sessions = spark.sql("""select * from values ('a', 's1', timestamp'2026-01-01 10:00', 'email'), ('a', 's2', timestamp'2026-01-03 10:00', null),
        ('a', 's3', timestamp'2026-01-05 09:00', 'ads'), ('a', 's4', timestamp'2026-01-09 09:00', 'ads'), ('b', 's5', timestamp'2026-01-01', 'email')
        as t(customer_id, session_id, session_start, channel)""")
    orders = spark.sql("""select * from values ('a', timestamp'2026-01-03 10:00', 10.0, 'x'), ('a', timestamp'2026-01-05 12:00', 5.0, 'x'),
        ('a', timestamp'2026-01-05 12:00', null, 'y'), ('b', timestamp'2025-12-31', 7.0, 'own'), (null, timestamp'2026-01-02', 9.0, 'x')
        as t(customer_id, order_time, amount, channel)""")
    got = {r["channel"]: tuple(r)[1:] for r in journeys.channel_attribution(sessions, orders).collect()}
    assert got == {"email": (1, 0, 0.5, 5.0), None: (0, 1, 0.5, 5.0), "ads": (2, 2, 2.0, 5.0), "own": (1, 1, 1.0, 7.0)}


def test_a_renamed_field_shows_its_batches(spark):
    payloads = [("b1", '{"amount": 1.5}'), ("b2", '{"amount": "USD 2"}'), ("b3", '{"order_total": 3, "items": "[1]", "Amount": null}'),
                ("b4", '{"order_total": 4.5, "x": {"amount": true}, "y": [1], "z": false}'), ("b5", "[1]"), ("b6", "amount"), ("b7", None)]
    got = {(r["field"], r["json_type"]): (r["rows"], r["first_batch"], r["last_batch"], r["in_contract"])
           for r in drift.payload_field_history(spark.createDataFrame(payloads, "batch_id string, payload string")).collect()}
    assert got == {
        ("amount", "number"): (1, "b1", "b1", True), ("amount", "string"): (1, "b2", "b2", True), ("order_total", "number"): (2, "b3", "b4", False),
        ("items", "string"): (1, "b3", "b3", True), ("Amount", "null"): (1, "b3", "b3", False), ("x", "object"): (1, "b4", "b4", False),
        ("y", "array"): (1, "b4", "b4", False), ("z", "boolean"): (1, "b4", "b4", False),
    }


@pytest.fixture(scope="module", params=["small", "odd"])
def models_in_duckdb(spark, request):
    """A test folder, and DuckDB with its tables and models."""
    tables = request.getfixturevalue(request.param)
    s, con = Store(spark, tables), duck(tables)
    for name in ("stg_events", "int_sessions", "int_order_items", "fct_orders", "fct_refunds", "dim_products"):
        con.register(name, s.models[name].toArrow())
        con.sql(f"CREATE TABLE t_{name} AS SELECT * FROM {name}")
        con.unregister(name)
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM t_{name}")
    return tables, con
