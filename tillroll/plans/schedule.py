"""Scheduled runs over one lasting warehouse.

Each run lands what arrived since the cursor, checks and loads it, brings sessions, orders, order lines and refunds up to
date from the new events alone, rebuilds the marts from these kept facts, checks everything, and
applies retention last.  Facts therefore outlive the raw events they came from.

A run commits twice: first its own row of the run log, so that a crash leaves a trace, then all its
changes together with the moved cursor.  A run that stops in between changes nothing else, and the next
one, in whatever process, starts from the same cursor.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import incremental, ingest, models, quality, staging
from tillroll.operators.stats import exact_percentiles
from tillroll.plans.landing import land_window
from tillroll.plans.loading import EVENTS_CURSOR, start_dimensions
from tillroll.plans.store import Store
from tillroll.session import run_dir
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.deliveries import merge_sessions

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
#: How long after the start of a run its marts are ready to read.
READY_DELAY = timedelta(seconds=120)
MIDNIGHTS = tuple(datetime(2026, 3, 30, tzinfo=timezone.utc) + timedelta(days=n) for n in range(8))

# Kept facts: the store attribute that holds each, and the column and days of its retention.
FACTS = {
    "int_sessions": ("sessions", "session_start"), "int_order_items": ("items", "order_time"),
    "fct_orders": ("orders", "order_time"), "fct_refunds": ("refunds", "refund_time"),
}
# Models rebuilt from the facts in every run, in two steps.
FIRST_MARTS = {
    "int_customer_activity": "activity", "dim_customers": "dim_customers", "dim_products": "dim_products",
    "mart_daily_revenue": "daily_revenue", "mart_conversion_funnel": "funnel",
}
LATER_MARTS = {"mart_cohort_retention": "cohorts", "mart_top_products": "top_products", "mart_refund_rate": "refund_rate"}

SUMMARY_SCHEMA = """run_id bigint, window_start timestamp, window_end timestamp, rows_in_batch bigint, rows_inserted bigint, raw_rows bigint,
    order_facts bigint, refund_facts bigint, gross_revenue decimal(18,2), refunded_amount decimal(18,2)"""


def _side_by_side(*jobs: Callable[[], object]) -> list:
    """Results of Spark jobs that do not depend on each other, submitted together."""
    with ThreadPoolExecutor(max_workers=16) as pool:
        return [f.result() for f in [pool.submit(job) for job in jobs]]


def _replace_all(wh: Warehouse, frames: dict[str, DataFrame]) -> None:
    """Write several tables side by side."""
    _side_by_side(*[partial(wh.replace, table, df) for table, df in frames.items()])


def open_store(spark: SparkSession, root: str, feeds: Store) -> Warehouse:
    """The warehouse under ``root``; a new one starts from the folder's raw table, history and cursor."""
    wh = Warehouse.open(spark, root)
    if wh.version:
        return wh
    for table in ("raw_events", "cursors", "run_log", "check_results"):
        wh.attach(table, f"{feeds.dir.rstrip('/')}/{table}.parquet")
    since = cursor(wh)
    start_dimensions(wh, feeds, since)
    wh.replace("load_manifest", ingest.loaded_batches(feeds.raw))
    stg = staging.stg_events(wh.read("raw_events"))  # each model parses only the fields and events that it needs
    _replace_all(wh, {
        "int_sessions": models.sessions(stg), "int_order_items": staging.order_items(stg),
        "fct_orders": models.fct_orders(stg, since), "fct_refunds": models.fct_refunds(stg, since),
        "run_summary": spark.createDataFrame([], SUMMARY_SCHEMA),
    })
    wh.commit()
    return wh


def cursor(wh: Warehouse) -> datetime:
    """Up to when deliveries are loaded."""
    row = wh.read("cursors").where(F.col("name") == EVENTS_CURSOR).select(F.unix_micros("value").alias("at")).first()
    return EPOCH + timedelta(microseconds=row["at"]) if row and row["at"] is not None else EPOCH


def add_sessions(sessions: DataFrame, fresh: DataFrame) -> DataFrame:
    """``sessions`` with the rollups of newly loaded events added; only sessions that got events are rolled up again."""
    ids = fresh.select("session_id")
    ids = F.broadcast(ids) if fresh.count() <= ingest.BROADCAST_ROWS else ids
    touched, others = (sessions.join(ids, "session_id", how).select(*sessions.columns) for how in ("left_semi", "left_anti"))
    return others.unionByName(merge_sessions(touched.unionByName(fresh)).select(*sessions.columns))


def update_facts(wh: Warehouse, inserted: DataFrame, feeds: Store, since: datetime, until: datetime) -> None:
    """Merge newly loaded events and the feeds' news into the kept facts and dimensions.

    A session adds up the rollups of each load, which is exact because an event is inserted once.
    """
    stg = staging.stg_events(inserted)
    t0, t1 = F.lit(since), F.lit(until)
    news = {t: feeds.table(t).where((F.col("delivered_at") > t0) & (F.col("delivered_at") <= t1)) for t in ("shoppers", "catalog")}
    fresh = wh.replace("new_sessions", models.sessions(stg))
    _replace_all(wh, {
        "int_sessions": add_sessions(wh.read("int_sessions"), fresh),
        "int_order_items": incremental.merge_by_key(wh.read("int_order_items"), staging.order_items(stg), "order_event_id"),
        "fct_orders": incremental.merge_by_key(wh.read("fct_orders"), models.fct_orders(stg, until), "order_id"),
        "fct_refunds": incremental.merge_by_key(wh.read("fct_refunds"), models.fct_refunds(stg, until), "refund_event_id"),
        "customers": ingest.merge_customers(wh.read("customers"), news["shoppers"], models.upsert_customers),
        "products": ingest.merge_products(wh.read("products"), news["catalog"], models.upsert_products),
    })


def rebuild_marts(wh: Warehouse, feeds: Store, as_of: datetime) -> Store:
    """Write customer activity, dimensions and marts from the kept facts; returns them all as one store."""
    s = Store(wh.spark, feeds.dir, as_of=as_of, tz=feeds.tz)
    raw = wh.read("raw_events")
    kept = {attribute: wh.read(table) for table, (attribute, _) in FACTS.items()}
    vars(s).update(kept, raw=raw, customers=wh.read("customers"), products=wh.read("products"))
    for step in (FIRST_MARTS, LATER_MARTS):
        _replace_all(wh, {table: getattr(s, attribute) for table, attribute in step.items()})
        vars(s).update({attribute: wh.read(table) for table, attribute in step.items()})
    return s


def keep_suspects(wh: Warehouse, before: DataFrame, inserted: DataFrame, new: int) -> DataFrame:
    """Bring the table of raw events that break a test up to date with the ``new`` inserted rows, and return it.

    Tests of the raw table count nothing else, so they give the same results on these few rows.  An
    event breaks a test by itself, or its id is on several rows, of which the last load brought one.
    Only a warehouse without this table reads all payloads.
    """
    stored = wh.exists("suspect_events")
    rows = inserted if stored else wh.read("raw_events")
    ids = rows.select("event_id")
    if stored:
        loaded = F.broadcast(ids) if new <= ingest.BROADCAST_ROWS else ids
        ids = ids.unionAll(before.select("event_id").join(loaded, "event_id", "left_semi"))
    repeated = wh.replace("repeated_ids", quality.assert_unique(ids, "event_id").select(F.col("value").alias("event_id")))
    suspects = quality.suspect_events(staging.stg_events(rows))
    if stored:
        suspects = suspects.unionByName(wh.read("suspect_events"))
    suspects = suspects.join(repeated, "event_id", "left_anti").select(*suspects.columns)
    if not repeated.isEmpty():
        copies = staging.stg_events(wh.read("raw_events").join(repeated, "event_id", "left_semi"))
        suspects = suspects.unionByName(copies.withColumn("row", F.monotonically_increasing_id()).select(*suspects.columns))
    return wh.replace("suspect_events", suspects)


def latency(inserted: DataFrame, ready_at: datetime) -> tuple[float | None, float | None]:
    """Median and 95th percentile of the seconds from an event to its marts, over one batch."""
    ready = F.lit(ready_at)
    rows = inserted.where(F.col("event_time") <= ready).select(((F.unix_micros(ready) - F.unix_micros("event_time")) / 1e6).alias("latency_s"))
    _, (median, high) = exact_percentiles(rows, "latency_s", [0.5, 0.95])
    return median, high


def retain(wh: Warehouse, as_of: datetime) -> int:
    """Delete what is past its retention and return the number of rows."""
    days = {"raw_events": ("event_time", incremental.EVENT_DAYS), "run_log": ("started_at", incremental.RUN_DAYS)}
    days |= {table: (column, incremental.FACT_DAYS) for table, (_, column) in FACTS.items()}
    days |= {"load_manifest": ("window_end", incremental.MANIFEST_DAYS), "suspect_events": ("event_time", incremental.EVENT_DAYS)}
    jobs = [partial(wh.drop_before, table, column, as_of - timedelta(days=n), by_day=table == "raw_events") for table, (column, n) in days.items()]
    deleted = dict(zip(days, _side_by_side(*jobs)))
    if deleted["run_log"]:
        wh.replace("check_results", incremental.cascade(wh.read("check_results"), wh.read("run_log").select("run_id")))
    return sum(n for table, n in deleted.items() if table != "suspect_events")  # these are copies of raw events


def _log(wh: Warehouse, values: dict) -> None:
    """Insert or complete one row of the run log."""
    schema = wh.schemas["run_log"]
    row = wh.spark.createDataFrame([tuple(values.get(f.name) for f in schema.fields)], schema)
    wh.replace("run_log", incremental.merge_by_key(wh.read("run_log"), row, "run_id"))


def store_checks(wh: Warehouse, run_id: int, results: list[Row], at: datetime) -> int:
    """Append the run's check results and return how many models failed an error test."""
    first = int(wh.read("check_results").agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]) + 1
    schema = "id bigint, run_id bigint, suite string, check_name string, severity string, success boolean, observed string, created_at timestamp"
    rows = [(n, run_id, *[r[c] for c in quality.RESULT_COLUMNS], at) for n, r in enumerate(results, first)]
    wh.append("check_results", wh.spark.createDataFrame(rows, schema))
    failed = {r["check_name"] for r in results if r["severity"] == "error" and not r["success"]}
    return len({t.model for t in quality.MODEL_TESTS if f"dbt.{t.name}" in failed})


def run_until(wh: Warehouse, feeds: Store, until: datetime, trigger: str = "schedule") -> int:
    """One scheduled run over all deliveries after the cursor up to ``until``; returns its id.

    A failing step is recorded as the run's error, and nothing else of the run is kept.
    """
    since = cursor(wh)
    started_at = until + ingest.LOAD_DELAY
    run_id = int(wh.read("run_log").agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0]) + 1
    run = {"run_id": run_id, "trigger": trigger, "started_at": started_at, "window_start": since, "window_end": until}
    if trigger == "schedule":
        run["scheduler_run_id"] = f"{until:%Y%m%dT%H%M%SZ}-{run_id}"
    _log(wh, run)
    wh.commit()
    try:
        run |= _work(wh, feeds, run)
    except Exception as e:
        wh = Warehouse.open(wh.spark, wh.root)
        _log(wh, run | {"finished_at": started_at, "error": f"{type(e).__name__}: {e}"})
        wh.commit()
        raise
    _log(wh, run)
    wh.commit()
    return run_id


def _work(wh: Warehouse, feeds: Store, run: dict) -> dict:
    since, until, started_at = run["window_start"], run["window_end"], run["started_at"]
    batch_id = f"{until:%Y%m%dT%H%M%SZ}"
    steps: dict[str, float] = {}
    clock = time.monotonic()

    def lap(step: str) -> None:
        nonlocal clock
        now = time.monotonic()
        steps[step], clock = round(now - clock, 3), now

    window = land_window(feeds.table("deliveries"), since, until, f"{wh.root}/landed")
    raw = wh.read("raw_events")  # stays the table as it was before the load

    def raw_checks() -> list[Row]:
        fresh = quality.source_freshness(raw, started_at)
        fresh = fresh.withColumn("observed", quality.observed_json(age_minutes=F.col("age_minutes"), state=F.col("state")))
        return quality.raw_batch_checks(window, quality.volume_baseline(raw, since, until)).collect() + fresh.collect()

    def load() -> DataFrame:
        return wh.append("raw_events", ingest.load_events(window, raw, batch_id, started_at), day_of="event_time")

    checks, rows, inserted = _side_by_side(raw_checks, window.count, load)
    new = inserted.count()
    entry = wh.spark.createDataFrame([(batch_id, since, until, rows, new, rows - new, started_at)], wh.schemas["load_manifest"])
    wh.replace("load_manifest", ingest.upsert_manifest(wh.read("load_manifest"), entry))
    lap("load")
    update_facts(wh, inserted, feeds, since, until)
    s = rebuild_marts(wh, feeds, started_at)
    lap("models")

    def tests_of(*models: str) -> list[Row]:
        tests = [t for t in quality.MODEL_TESTS if t.model in models]
        return quality.model_test_suite(s.models, tests).collect() if tests else []

    def event_tests() -> list[Row]:
        suspects = keep_suspects(wh, raw, inserted, new)
        return quality.model_test_suite({"raw_events": suspects, "stg_events": suspects}, quality.EVENT_TESTS).collect()

    (median, high), published, *results = _side_by_side(
        lambda: latency(inserted, started_at + READY_DELAY),
        s.orders.where(F.col("_source_loaded_at") >= F.lit(started_at)).count,
        event_tests,
        *[partial(tests_of, model) for model in s.models if model not in ("raw_events", "stg_events")],
        quality.mart_suite(s.daily_revenue, s.funnel, s.cohorts, s.raw, s.orders, batch_id).collect,
    )
    failed = store_checks(wh, run["run_id"], checks + [r for part in results for r in part], started_at)
    lap("checks")

    deleted = retain(wh, until)
    wh.replace("cursors", ingest.advance_watermark(wh.read("cursors"), EVENTS_CURSOR, until, started_at))
    wh.append("run_summary", summary(wh, run["run_id"], since, until, rows, new))
    lap("retention")
    return {
        "finished_at": started_at + timedelta(seconds=sum(steps.values())), "rows_emitted": rows, "rows_inserted": new,
        "duplicates_dropped": rows - new, "rows_deleted_retention": deleted, "models_ok": len(s.models) - failed, "models_failed": failed,
        "orders_published": published, "warehouse_bytes": wh.bytes(), "step_seconds": steps, "latency_p50_s": median, "latency_p95_s": high,
    }


def summary(wh: Warehouse, run_id: int, since: datetime, until: datetime, rows: int, new: int) -> DataFrame:
    """What the run loaded, and the size and value of the facts it leaves."""
    no_money = F.lit(0).cast("decimal(18,2)")

    def total(table: str, column: str) -> Row:
        return wh.read(table).agg(F.count("*").alias("n"), F.coalesce(F.sum(column), no_money).cast("decimal(18,2)").alias("money")).first()

    orders, refunds, kept = _side_by_side(
        lambda: total("fct_orders", "amount"), lambda: total("fct_refunds", "refund_amount"), wh.read("raw_events").count
    )
    row = (run_id, since, until, rows, new, kept, orders["n"], refunds["n"], orders["money"], refunds["money"])
    return wh.spark.createDataFrame([row], SUMMARY_SCHEMA)


def scheduled_runs(spark: SparkSession, tables_dir: str, run_times: tuple[datetime, ...] = MIDNIGHTS, root: str | None = None) -> DataFrame:
    """One row per run of the scheduled job at ``run_times``, with what it loaded and the facts it left.

    ``root`` names the warehouse's folder.  Runs whose time its cursor has passed are not repeated, so a
    call after a stop takes up where the last one ended.  Without it a new warehouse is started.
    """
    feeds = Store(spark, tables_dir)
    root = root or run_dir(spark, "store")
    wh = open_store(spark, root, feeds)
    for at in sorted(run_times):
        if at > cursor(wh):
            run_until(wh, feeds, at)
    return wh.read("run_summary").drop("run_id")
