"""The delivery streams against batch statements of their final results.

Streams run over the test folders' delivery feed; the restart tests land the
feed as several files in arrival order and stop the stream between them.
"""

from __future__ import annotations

import shutil
import time
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck, rows_of, sql_rows
from tillroll.functions.vocab import LOCAL_TZ
from tillroll.operators import marts, models, staging
from tillroll.streaming import deliveries as steps
from tillroll.streaming import jobs
from tillroll.streaming.jobs import RawIngest

DEDUP_COLUMNS = ["event_id", "event_type", "event_time", "sent_at", "customer_id", "amount", "delivered_at"]
SESSION_COLUMNS = [
    "session_id", "customer_id", "device", "channel", "session_start", "session_end", "events",
    "viewed_product", "added_to_cart", "started_checkout", "converted",
]


def land_in_chunks(tables_dir: str, folder, chunks: int = 3) -> list[str]:
    """Write the deliveries as ``chunks`` flat files in arrival order, one after another."""
    folder.mkdir(parents=True, exist_ok=True)
    table = pq.read_table(f"{tables_dir}/deliveries.parquet").sort_by("delivered_at")
    n = table.num_rows
    paths = []
    for i in range(chunks):
        part = table.slice(n * i // chunks, n * (i + 1) // chunks - n * i // chunks)
        p = folder / f"part-{i:03d}.parquet"
        pq.write_table(part, p)
        time.sleep(0.05)
        paths.append(p)
    return paths


@pytest.mark.parametrize("which", ["small", "odd"])
def test_dedup_is_first_arrival(spark, which, request):
    tables = request.getfixturevalue(which)
    got = rows_of(jobs.dedup_stream(spark, tables), DEDUP_COLUMNS)
    want = sql_rows(duck(tables), steps.FIRST_ARRIVALS_SQL, DEDUP_COLUMNS)
    assert_same(got, want)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_bucket_counts(spark, which, request):
    tables = request.getfixturevalue(which)
    cols = ["bucket_start", "bucket_end", "events", "session_starts"]
    got = rows_of(jobs.bucket_count_stream(spark, tables), cols)
    assert_same(got, sql_rows(duck(tables), steps.BUCKET_COUNTS_SQL, cols))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_daily_revenue(spark, which, request):
    tables = request.getfixturevalue(which)
    cols = ["day", "orders", "gross_revenue", "refunds", "refunded_amount", "net_revenue"]
    got = rows_of(jobs.daily_revenue_stream(spark, tables), cols)
    assert_same(got, sql_rows(duck(tables), steps.DAILY_TOTALS_SQL, cols))


def test_ingest_adds_each_loadable_id_once(spark, small):
    raw = spark.read.parquet(f"{small}/raw_events.parquet")
    d = spark.read.parquet(f"{small}/deliveries.parquet")
    out = jobs.ingest_stream(spark, small)
    assert out.count() == out.select("event_id").distinct().count()
    loadable = d.filter(F.col("event_id").isNotNull() & F.col("event_type").isNotNull() & F.col("event_time").isNotNull())
    want = raw.select("event_id").union(loadable.select("event_id")).distinct()
    assert out.select("event_id").exceptAll(want).count() == 0
    assert want.exceptAll(out.select("event_id")).count() == 0
    # The starting rows are kept exactly as they were.
    assert raw.exceptAll(out).count() == 0


def test_restart_resumes_and_matches_one_pass(spark, small, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    chunks = land_in_chunks(small, tmp_path / "chunks")
    state = str(tmp_path / "state")
    one_pass = jobs.ingest_stream(spark, small, deliveries_path=str(tmp_path / "chunks"), state_dir=str(tmp_path / "one"))
    # Land the first chunk, stream it, stop; then land the rest and restart on the same state.
    shutil.copy(chunks[0], landing / chunks[0].name)
    first = jobs.ingest_stream(spark, small, state_dir=state, files_per_trigger=1, deliveries_path=str(landing))
    n_first = first.count()
    for c in chunks[1:]:
        shutil.copy(c, landing / c.name)
        time.sleep(0.05)
    final = jobs.ingest_stream(spark, small, state_dir=state, files_per_trigger=1, deliveries_path=str(landing))
    assert final.count() > n_first
    cols = ["event_id", "event_type", "event_time", "sent_at", "payload"]
    assert rows_of(final, cols) == rows_of(one_pass, cols)


def test_replayed_micro_batch_inserts_nothing_twice(spark, small, tmp_path):
    raw = RawIngest(spark, small, str(tmp_path / "state"))
    batch = spark.read.parquet(f"{small}/deliveries.parquet")
    once = raw.load(batch, 0).count()
    again = raw.load(batch, 0).count()
    assert once == again > 0
    assert raw.raw_before().count() == spark.read.parquet(f"{small}/raw_events.parquet").count() + once
    # A later micro-batch carrying the same rows adds nothing.
    assert raw.load(batch, 1).count() == 0


def test_late_updates_equal_a_full_rebuild(spark, small, tmp_path):
    chunks_dir = tmp_path / "chunks"
    land_in_chunks(small, chunks_dir, chunks=3)
    job = jobs.late_updates_stream(
        spark, small, state_dir=str(tmp_path / "state"), files_per_trigger=1, deliveries_path=str(chunks_dir)
    )
    final_raw = job.raw.raw_before()
    stg = staging.stg_events(final_raw)
    assert rows_of(job.current_sessions(), SESSION_COLUMNS) == rows_of(models.sessions(stg), SESSION_COLUMNS)
    order_cols = ["order_id", "order_event_id", "customer_id", "order_time", "amount", "line_count", "promo"]
    assert rows_of(job.current_orders(), order_cols) == rows_of(models.fct_orders(stg, "2026-04-05"), order_cols)
    refund_cols = ["refund_event_id", "order_id", "refund_time", "refund_amount", "reason"]
    assert rows_of(job.current_refunds(), refund_cols) == rows_of(models.fct_refunds(stg, "2026-04-05"), refund_cols)


def test_late_daily_mart_matches_batch_mart(spark, small, tmp_path):
    chunks_dir = tmp_path / "chunks"
    land_in_chunks(small, chunks_dir, chunks=2)
    job = jobs.late_updates_stream(
        spark, small, state_dir=str(tmp_path / "state"), files_per_trigger=1, deliveries_path=str(chunks_dir)
    )
    stg = staging.stg_events(job.raw.raw_before())
    full = marts.daily_revenue(models.fct_orders(stg, "2026-04-05"), models.fct_refunds(stg, "2026-04-05"), job.customers, LOCAL_TZ)
    got = job.current_daily()
    # Every day the stream touched equals the full rebuild's row for that day.
    assert got.count() > 0
    assert rows_of(got) == rows_of(full.join(got.select("day"), "day", "left_semi"))
    # Every other day still has the row it started with.
    start = marts.daily_revenue(job.base_orders, job.base_refunds, job.customers, LOCAL_TZ)
    assert rows_of(start.join(got.select("day"), "day", "left_anti")) == rows_of(full.join(got.select("day"), "day", "left_anti"))


def test_days_changed_by_an_earlier_order_and_by_a_moved_one(spark):
    schema = "order_id string, customer_id string, order_time timestamp"

    def orders(*rows):
        return spark.createDataFrame([(o, c, datetime(2026, 3, day, 18)) for o, c, day in rows], schema)

    before = orders(("a", "ann", 10), ("b", "bob", 12), ("c", "cy", 20))
    # An older order of ann arrives late, and a new version moves bob's order by a day.
    new = orders(("d", "ann", 5), ("b", "bob", 13))
    after = orders(("a", "ann", 10), ("d", "ann", 5), ("b", "bob", 13), ("c", "cy", 20))
    refunds = spark.createDataFrame([(datetime(2026, 3, 25, 18),), (None,)], "refund_time timestamp")
    days = steps.changed_days(before, after, new, refunds, LOCAL_TZ)
    assert sorted(r["day"].day for r in days.collect()) == [5, 10, 12, 13, 25]
