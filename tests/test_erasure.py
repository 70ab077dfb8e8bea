"""Erased customers leave no trace in any table, and nobody else loses anything."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from conftest import rows_of
from tillroll.operators import models, staging
from tillroll.plans import erasure, schedule
from tillroll.plans.erasure import erase
from tillroll.plans.store import Store

HOT = "c9990000001"


def expected(tables: str, listed: set[str]) -> dict[str, tuple[int, int]]:
    """Deleted and kept rows of each source table, row by row."""
    raw, deliveries, shoppers = (pd.read_parquet(f"{tables}/{t}.parquet") for t in ("raw_events", "deliveries", "shoppers"))

    def owner(payload: str) -> tuple:
        try:
            fields = json.loads(payload)
        except ValueError:
            return None, None
        return (fields.get("customer_id"), fields.get("session_id")) if isinstance(fields, dict) else (None, None)

    owners = {"raw_events": [owner(p) for p in raw["payload"]],
              "deliveries": [tuple(None if pd.isna(v) else v for v in r) for r in deliveries[["customer_id", "session_id"]].itertuples(index=False)]}
    visits = {s for rows in owners.values() for c, s in rows if c in listed and s is not None}
    out = {}
    for table, rows in owners.items():
        gone = sum(c in listed or (c is None and s in visits) for c, s in rows)
        out[table] = gone, len(rows) - gone
    gone = int(shoppers["customer_id"].isin(listed).sum())
    return out | {"shoppers": (gone, len(shoppers) - gone)}


@pytest.mark.parametrize("which", ["odd"])
def test_erasure_reaches_every_table_and_happens_once(spark, which, request, tmp_path):
    tables = request.getfixturevalue(which)
    feeds = Store(spark, tables)
    wh = schedule.open_store(spark, str(tmp_path / "store"), feeds)
    for table in ("deliveries", "shoppers"):
        wh.attach(table, f"{tables}/{table}.parquet")
    listed = {HOT, "nobody", feeds.orders.where(f"customer_id != '{HOT}'").orderBy("order_id").first()["customer_id"]}
    counts = {t: (deleted, kept) for t, deleted, kept in erase(wh, feeds, sorted(listed))}
    assert counts == expected(tables, listed) and counts["raw_events"][0] > 0

    for table in wh.tables:
        rows = wh.read(table)
        if "customer_id" in rows.columns:
            assert rows.where(rows["customer_id"].isin(listed)).count() == 0, table
    stg = staging.stg_events(wh.read("raw_events"))
    assert rows_of(wh.read("int_sessions")) == rows_of(models.sessions(stg))
    ids = ["order_id", "order_event_id", "amount"]
    assert set(rows_of(wh.read("fct_orders"), ids)) <= set(rows_of(models.fct_orders(stg, "2026-04-05"), ids))
    assert all(deleted == 0 for _, deleted, _ in erase(wh, feeds, sorted(listed)))


def test_events_are_found_without_parsing_payloads_again(spark, small, tmp_path, monkeypatch):
    feeds = Store(spark, small)
    wh = schedule.open_store(spark, str(tmp_path / "store"), feeds)
    for table in ("deliveries", "shoppers"):
        wh.attach(table, f"{small}/{table}.parquet")
    plans = []

    def stop(events, *_):
        plans.append(events._jdf.queryExecution().optimizedPlan().toString())
        raise InterruptedError

    monkeypatch.setattr(erasure, "events_of", stop)
    with pytest.raises(InterruptedError):
        erase(wh, feeds, [HOT])
    assert len(plans) == 1 and "from_json" not in plans[0]
