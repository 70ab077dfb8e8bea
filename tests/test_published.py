"""Folding the tables of a stream between micro-batches, restarts and failures changes nothing that they publish."""

from __future__ import annotations

import pytest

from conftest import duck, rows_of, sql_rows
from test_streams import SESSION_COLUMNS, land_in_chunks
from tillroll.operators import models, staging
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming import deliveries as steps
from tillroll.streaming.published import PUBLISHED, PublishedTables, compact_stream_tables

COLUMNS = {
    "raw_events": ["event_id", "event_time", "sent_at", "payload"], "sessions": SESSION_COLUMNS,
    "fct_orders": ["order_id", "order_event_id", "amount"], "bucket_counts": ["bucket_start", "bucket_end", "events", "session_starts"],
}


def published(tables: PublishedTables) -> dict[str, list]:
    return {name: rows_of(tables.read(name), COLUMNS[name]) for name in PUBLISHED}


def test_folding_at_any_time_leaves_the_same_rows(spark, odd, tmp_path, monkeypatch):
    feed = tmp_path / "feed"
    later = [(p, p.rename(tmp_path / p.name)) for p in land_in_chunks(odd, feed)][1:]
    (tmp_path / "part-000.parquet").rename(feed / "part-000.parquet")
    root = str(tmp_path / "state")
    first = PublishedTables(spark, odd, root, str(feed))
    first.run()
    before = published(first)
    reader = Warehouse.open(spark, first.wh.root).read("sessions")

    with monkeypatch.context() as broken:
        broken.setattr(steps, "merge_sessions", lambda rows: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            PublishedTables(spark, odd, root, str(feed)).fold()
    assert published(PublishedTables(spark, odd, root, str(feed))) == before

    first.fold()
    assert published(first) == before and max(first.fold().values()) == 1
    assert reader.count() >= len(before["sessions"])  # opened before the fold, still readable
    epoch = first.wh.marks["epoch"]
    first.handle(spark.read.parquet(str(feed)), epoch)  # a replay after the commit
    assert published(first) == before

    for name, held in later:
        held.rename(name)
    report = {r["table_name"]: r for r in compact_stream_tables(spark, odd, root, str(feed), files_per_trigger=1).collect()}
    end = PublishedTables(spark, odd, root, str(feed))
    rows = published(end)
    assert {n: (r["rows"], r["generations_before"], r["generations_after"]) for n, r in report.items()} == {n: (len(rows[n]), 3, 1) for n in PUBLISHED}
    assert rows["bucket_counts"] == sql_rows(duck(odd), steps.BUCKET_COUNTS_SQL, COLUMNS["bucket_counts"])
    stg = staging.stg_events(end.read("raw_events"))
    assert rows["sessions"] == rows_of(models.sessions(stg), SESSION_COLUMNS)
    assert rows["fct_orders"] == rows_of(models.fct_orders(stg, "2026-04-05"), COLUMNS["fct_orders"])
    assert report["sessions"]["events"] == stg.where("session_id is not null").count()
