"""Scheduled runs over one lasting warehouse, against a plain simulation of them."""

from __future__ import annotations

from datetime import timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from tillroll.operators import ingest, models, quality, staging
from tillroll.plans import schedule
from tillroll.plans.store import Store
from tillroll.sources.warehouse import Warehouse


def simulated(spark, folder: str, times) -> list[tuple]:
    """Each run's totals, with the raw table and the facts held in dictionaries."""
    store = Store(spark, folder)
    raw = {r["event_id"]: r["event_time"] for r in store.raw.collect()}
    orders = {r["order_id"]: (r["order_time"], r["amount"]) for r in store.orders.collect()}
    refunds = {r["refund_event_id"]: (r["refund_time"], r["refund_amount"]) for r in store.refunds.collect()}
    since = schedule.MIDNIGHTS[0] - timedelta(days=1)
    out = []
    for until in times:
        window = ingest.delivery_window(store.table("deliveries"), since, until)
        empty = store.raw.limit(0)
        candidates = ingest.load_events(window, empty, "b", until)
        known = spark.createDataFrame([(i,) for i in raw], "event_id string")
        new = candidates.join(known, "event_id", "left_anti").collect()
        stg = staging.stg_events(spark.createDataFrame(new, candidates.schema))
        raw |= {r["event_id"]: r["event_time"] for r in new}
        orders |= {r["order_id"]: (r["order_time"], r["amount"]) for r in models.fct_orders(stg, until).collect()}
        refunds |= {r["refund_event_id"]: (r["refund_time"], r["refund_amount"]) for r in models.fct_refunds(stg, until).collect()}
        cut, old = until.replace(tzinfo=None) - timedelta(days=30), until.replace(tzinfo=None) - timedelta(days=180)
        raw = {i: t for i, t in raw.items() if t >= cut}
        orders = {i: f for i, f in orders.items() if not f[0] or f[0] >= old}
        refunds = {i: f for i, f in refunds.items() if not f[0] or f[0] >= old}
        money = [float(sum((m or Decimal(0) for _, m in facts.values()), Decimal(0))) for facts in (orders, refunds)]
        out.append((since.replace(tzinfo=None), until.replace(tzinfo=None), window.count(), len(new), len(raw), len(orders), len(refunds), *money))
        since = until
    return out


def test_runs_resume_after_a_stop_and_after_a_failure(spark, small, tmp_path, monkeypatch):
    root, times = str(tmp_path / "store"), schedule.MIDNIGHTS[:4:3] + schedule.MIDNIGHTS[6:7]
    schedule.scheduled_runs(spark, small, times[:1], root)
    before = Warehouse.open(spark, root)

    with monkeypatch.context() as broken:
        broken.setattr(schedule, "rebuild_marts", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            schedule.scheduled_runs(spark, small, times, root)
    after = Warehouse.open(spark, root)
    changed = {t for t in after.tables if after.tables[t] != before.tables[t]}
    assert changed == {"run_log"}  # the failed run leaves its row and nothing else

    rows = rows_of(schedule.scheduled_runs(spark, small, times, root))
    assert rows == simulated(spark, small, times)
    wh = Warehouse.open(spark, root)
    runs = wh.read("run_log").orderBy("run_id").collect()[-4:]
    assert [bool(r["error"]) for r in runs] == [False, True, False, False]
    assert all(r["finished_at"] and r["warehouse_bytes"] for r in runs if not r["error"])
    checks = wh.read("check_results").where(f"run_id = {runs[-1]['run_id']}").collect()
    assert {r["suite"] for r in checks} == {"raw_batch", "dbt_freshness", "dbt_test", "marts", "reconciliation"}
    assert next(r for r in checks if r["check_name"].startswith("dbt.relationships_fct_refunds"))["success"] is not None

    # The kept sessions equal those of all events ever loaded, although older events are gone from the raw table.
    first = spark.read.parquet(f"{small}/raw_events.parquet")
    later = wh.read("raw_events").join(first, "event_id", "left_anti").select(*first.columns)
    ids = ["session_id", "events", "session_start", "converted"]
    assert rows_of(wh.read("int_sessions"), ids) == rows_of(models.sessions(staging.stg_events(first.unionByName(later))), ids)


def test_event_tests_read_suspects_and_count_as_on_the_whole_table(spark, small, tmp_path):
    wh = schedule.open_store(spark, str(tmp_path / "store"), Store(spark, small))
    first = wh.read("raw_events")
    # Made-up faults: ids that come twice within a load and across loads, an unknown type, a device and a session that are missing.
    payloads = ['{"session_id": "s1", "device": "toaster"}', "{}", '{"session_id": "s2", "device": "mobile"}']
    known = first.agg(F.min("event_id"), F.max("event_id")).first()
    batches = [[("n1", "page_view", 0), ("n2", "page_view", 1), ("n2", "page_view", 2)], [(known[0], "page_view", 2), ("n1", "teleport", 2)], [("n3", None, 1), ("n4", "page_view", 2)]]
    for batch in batches:
        rows = spark.createDataFrame([(i, t, payloads[p]) for i, t, p in batch], "event_id string, event_type string, payload string")
        rest = first.drop("event_id", "event_type", "payload").limit(1)
        before = wh.read("raw_events")
        inserted = wh.append("raw_events", rows.crossJoin(rest).select(*first.columns))
        suspects = schedule.keep_suspects(wh, before, inserted, inserted.count())
        whole = {"raw_events": wh.read("raw_events"), "stg_events": staging.stg_events(wh.read("raw_events"))}
        found = quality.model_test_suite(dict.fromkeys(whole, suspects), quality.EVENT_TESTS)
        assert found.collect() == quality.model_test_suite(whole, quality.EVENT_TESTS).collect()
        assert suspects.count() < 100 < first.count()
    wh.append("raw_events", first.where("false"))
    read = []
    real = staging.stg_events
    with pytest.MonkeyPatch.context() as watched:
        watched.setattr(staging, "stg_events", lambda raw: read.append(raw.count()) or real(raw))
        schedule.keep_suspects(wh, wh.read("raw_events"), first.where("false"), 0)
    assert read == [0]  # no payload of earlier loads is parsed again


def test_only_sessions_with_new_events_are_rolled_up_again(spark, small, monkeypatch):
    events = staging.stg_events(spark.read.parquet(f"{small}/raw_events.parquet"))
    late = F.pmod(F.xxhash64("event_id"), F.lit(50)) == 0
    old, fresh = models.sessions(events.where(~late)), models.sessions(events.where(late))
    rolled = []
    real = schedule.merge_sessions
    monkeypatch.setattr(schedule, "merge_sessions", lambda rows: rolled.append(rows.count()) or real(rows))
    for broadcast_rows in (2_000_000, 0):
        monkeypatch.setattr(ingest, "BROADCAST_ROWS", broadcast_rows)
        assert rows_of(schedule.add_sessions(old, fresh)) == rows_of(models.sessions(events))
    assert max(rolled) <= 2 * fresh.count() < old.count()


def test_the_raw_table_is_rewritten_by_day_when_rows_expire(spark, small, tmp_path):
    wh = schedule.open_store(spark, str(tmp_path / "store"), Store(spark, small))
    given, at = wh.tables["raw_events"], wh.read("raw_events").selectExpr("min(event_time)").first()[0]
    assert given == [f"{small}/raw_events.parquet"]  # read in place
    cutoff = at.replace(tzinfo=timezone.utc) + timedelta(days=1)
    old = wh.read("raw_events").where(F.col("event_time") < F.lit(cutoff)).count()
    kept = wh.read("raw_events").count() - old
    assert wh.drop_before("raw_events", "event_time", cutoff, by_day=True) == old > 0
    assert wh.read("raw_events").count() == kept and all("/day=" in p for p in wh.tables["raw_events"])


def test_whole_days_are_dropped_without_rewriting_them(spark, tmp_path):
    wh = Warehouse.open(spark, str(tmp_path / "days"))
    hours = spark.sql("select explode(sequence(timestamp'2026-03-01', timestamp'2026-03-04 23:00', interval 6 hours)) as at")
    wh.append("t", hours, day_of="at")
    kept = wh.tables["t"][2:]
    cutoff = schedule.MIDNIGHTS[0].replace(month=3, day=2, hour=12)
    assert wh.drop_before("t", "at", cutoff) == 6
    assert [p for p in wh.tables["t"] if p in kept] == kept and len(wh.tables["t"]) == 3
    assert wh.read("t").count() == 10 and wh.drop_before("t", "at", cutoff) == 0


def test_two_writers_cannot_commit_the_same_version(spark, tmp_path):
    a, b = (Warehouse.open(spark, str(tmp_path / "shared")) for _ in range(2))
    a.replace("t", spark.range(3))
    b.replace("t", spark.range(5))
    a.commit()
    with pytest.raises(Exception, match="exist"):
        b.commit()
    assert Warehouse.open(spark, a.root).read("t").count() == 3
