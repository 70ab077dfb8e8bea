"""Incremental upkeep and scheduled runs: keyed merges, retention, check history, the run itself.

Every job here reads the tables of one folder, writes what it changes to a
``Warehouse`` under the cluster's shared folder and returns the written table
read back, so each result is a committed table and later steps start from it
instead of re-running the lineage that built it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import incremental, ingest, models, quality
from tillroll.operators.staging import STG_COLUMNS
from tillroll.operators.stats import exact_percentiles
from tillroll.plans import checks, schedule
from tillroll.plans.loading import open_warehouse
from tillroll.plans.graph import MODEL_ATTRS, MODEL_PARENTS, model_levels
from tillroll.plans.store import DEFAULT_AS_OF, Store
from tillroll.session import run_dir
from tillroll.sources.warehouse import Warehouse

SPLIT = datetime(2026, 3, 20, tzinfo=timezone.utc)
LATENCY_BATCH = "20260315T120000Z"
RUN_START = datetime(2026, 3, 28, tzinfo=timezone.utc)
RUN_BATCH = "20260329T003000Z"

UTC = timezone.utc


def _loaded_by(stg: DataFrame, cut) -> DataFrame:
    return stg.filter(F.col("loaded_at") <= F.lit(cut).cast("timestamp"))


# ---------------------------------------------------------------- incremental models


def changed_since(spark: SparkSession, tables_dir: str, high_water=SPLIT) -> DataFrame:
    """Staged events loaded strictly after a high-water mark."""
    return incremental.changed_since(Store(spark, tables_dir).stg, high_water).select(*STG_COLUMNS)


def incremental_orders(spark: SparkSession, tables_dir: str, split=SPLIT, as_of1=None, as_of2=DEFAULT_AS_OF) -> DataFrame:
    """Order facts built up to ``split``, then merged with the orders of everything loaded later."""
    s = Store(spark, tables_dir)
    wh = s.warehouse
    target = wh.replace("fct_orders", models.fct_orders(_loaded_by(s.stg, split), as_of1 or split))
    return wh.replace("fct_orders", incremental.incremental_orders(s.stg, target, as_of2))


def sessions_incremental(spark: SparkSession, tables_dir: str, split=SPLIT, steps: tuple = ()) -> DataFrame:
    """The session table built up to ``split`` and brought current by successive increments.

    ``steps`` are further load-time cuts applied in order before the final increment
    over everything; each increment rebuilds the sessions it touches from all their events.
    """
    s = Store(spark, tables_dir)
    wh = s.warehouse
    target = wh.replace("sessions", models.sessions(_loaded_by(s.stg, split)))
    for cut in steps:
        target = wh.replace("sessions", incremental.incremental_sessions(_loaded_by(s.stg, cut), target))
    return wh.replace("sessions", incremental.incremental_sessions(s.stg, target))


def append_new_columns(spark: SparkSession, tables_dir: str, split=SPLIT, as_of1=None, as_of2=DEFAULT_AS_OF) -> DataFrame:
    """Merge a delta carrying ``line_count`` into an older order table built without it.

    The stored schema is widened first (old rows read null in the new column), then
    the keyed merge runs as in ``incremental_orders``.
    """
    s = Store(spark, tables_dir)
    wh = s.warehouse
    target = wh.replace("fct_orders", models.fct_orders(_loaded_by(s.stg, split), as_of1 or split).drop("line_count"))
    delta = models.fct_orders(incremental.changed_since(s.stg, incremental.high_water(target)), as_of2)
    wh.add_columns("fct_orders", delta)
    merged = incremental.merge_by_key(wh.read("fct_orders"), delta, "order_id")
    return wh.replace("fct_orders", merged.select(*models.ORDER_COLUMNS))


# ---------------------------------------------------------------- retention and cascades


RETENTION = {
    "raw_events": ("event_time", incremental.EVENT_DAYS),
    "fct_orders": ("order_time", incremental.FACT_DAYS),
    "fct_refunds": ("refund_time", incremental.FACT_DAYS),
    "sessions": ("session_start", incremental.FACT_DAYS),
    "int_sessions": ("session_start", incremental.FACT_DAYS),
    "run_log": ("started_at", incremental.RUN_DAYS),
}

REPORT_SCHEMA = "table_name string, cutoff timestamp, rows_deleted bigint"


def retention_pass(wh: Warehouse, as_of) -> list[tuple]:
    """Rewrite every retained table of the warehouse without its expired rows.

    Tables not yet in the warehouse are skipped; manifest rows go by window end,
    and check results go with their run.
    Returns ``(table_name, cutoff, rows_deleted)`` per table, counted before the rewrite.
    """
    report = []
    for name, (column, days) in RETENTION.items():
        if not wh.exists(name):
            continue
        df = wh.read(name)
        cutoff = incremental.retention_cutoff(as_of, days)
        row = df.agg(F.count_if(incremental.expired(df, column, cutoff)).alias("n"), cutoff.alias("c")).first()
        if row["n"]:
            wh.replace(name, incremental.retain(df, column, as_of, days))
            if name == "run_log" and wh.exists("check_results"):
                wh.replace("check_results", incremental.cascade(wh.read("check_results"), wh.read("run_log").select("run_id")))
        report.append((name, row["c"], int(row["n"])))
    if wh.exists("load_manifest"):
        wh.replace("load_manifest", incremental.manifest_retention(wh.read("load_manifest"), as_of))
    return report


def _retention_warehouse(s: Store) -> Warehouse:
    wh = open_warehouse(s, "retention")
    wh.attach("run_log", f"{s.dir.rstrip('/')}/run_log.parquet")
    wh.replace("load_manifest", ingest.loaded_batches(s.raw))
    wh.replace("fct_orders", s.orders)
    wh.replace("fct_refunds", s.refunds)
    wh.replace("sessions", s.sessions)
    return wh


def apply_retention(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Delete expired rows of the raw table, the facts, sessions and the run log; report per table."""
    s = Store(spark, tables_dir)
    wh = _retention_warehouse(s)
    return spark.createDataFrame(retention_pass(wh, as_of), REPORT_SCHEMA)


def cascade_delete(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, run_days: int = incremental.RUN_DAYS) -> DataFrame:
    """Check results (and fault records) of the runs that retention keeps."""
    s = Store(spark, tables_dir)
    wh = s.warehouse
    kept = incremental.kept_runs(s.table("run_log"), as_of, run_days)
    wh.replace("fault_log", incremental.cascade(s.table("fault_log"), kept))
    return wh.replace("check_results", incremental.cascade(s.table("check_results"), kept))


# ---------------------------------------------------------------- check history and latency


def persist_checks(spark: SparkSession, tables_dir: str, run_id: int = 1, batch_id: str = checks.CHECK_BATCH) -> DataFrame:
    """Append the raw suite of one window to the results table under a run id."""
    s = Store(spark, tables_dir)
    suite = checks.batch_suite(s, batch_id)
    s.warehouse.append("check_results", suite.select(F.lit(run_id).cast("bigint").alias("run_id"), *quality.RESULT_COLUMNS))
    return s.warehouse.read("check_results")


def latency_row(raw: DataFrame, batch_id: str, ready_at=None) -> tuple:
    """``(batch_id, events, p50, p95)`` of event-to-mart latency for one batch, exact."""
    if ready_at is None:
        ready_at = ingest.window_of(batch_id)[1] + schedule.READY_DELAY
    ready = F.lit(ready_at).cast("timestamp")
    rows = raw.filter((F.col("batch_id") == batch_id) & (F.col("event_time") <= ready)).select(
        ((F.unix_micros(ready) - F.unix_micros("event_time")) / 1e6).alias("latency_s")
    )
    n, (p50, p95) = exact_percentiles(rows, "latency_s", [0.5, 0.95])
    return batch_id, n, p50, p95


def publish_latency(spark: SparkSession, tables_dir: str, batch_id: str = LATENCY_BATCH, ready_at=None) -> DataFrame:
    """Median and 95th percentile seconds from event to mart for one loaded batch."""
    row = latency_row(Store(spark, tables_dir).raw, batch_id, ready_at)
    return spark.createDataFrame([row], "batch_id string, events bigint, latency_p50_s double, latency_p95_s double")


def orders_published(spark: SparkSession, tables_dir: str, started_at=RUN_START) -> DataFrame:
    """Order facts whose source load time is at or after a run's start."""
    orders = Store(spark, tables_dir).orders
    return orders.agg(F.count_if(F.col("_source_loaded_at") >= F.lit(started_at).cast("timestamp")).cast("bigint").alias("orders_published"))


# ---------------------------------------------------------------- building the models


BUILD_SCHEMA = "position int, model string, status string, rows bigint, tests_run int, tests_failed int, error_tests_failed int"


def build_all(s: Store, wh: Warehouse) -> tuple[list[tuple], DataFrame | None]:
    """Build every model in dependency order, each written and then tested.

    Models of one level do not depend on each other, so they are written by
    concurrent Spark jobs (submitted from a few driver threads) and tested in one
    suite.  A model whose error test fails is kept as written but marks every
    model below it as skipped.  Relationship tests wait until their parent model
    is built.  Returns one status tuple per model, in build order, and the check
    rows of all tests run.
    """
    position = {name: i for i, name in enumerate(MODEL_PARENTS, start=1)}
    built: dict[str, DataFrame] = {}
    blocked: set[str] = set()
    statuses: dict[str, tuple] = {}
    results, pending = [], []
    tallies: dict[str, list[int]] = {}
    row_counts: dict[str, int] = {}

    def publish(name: str) -> tuple[str, DataFrame, int]:
        df = getattr(s, MODEL_ATTRS[name])
        if name != "raw_events":
            df = wh.replace(name, df)
        return name, df, df.count()

    for level in model_levels():
        todo = []
        for name in level:
            if any(p in blocked for p in MODEL_PARENTS[name]):
                blocked.add(name)
                statuses[name] = (position[name], name, "skipped", None, 0, 0, 0)
            else:
                todo.append(name)
        with ThreadPoolExecutor(max_workers=max(1, len(todo))) as pool:
            published = list(pool.map(publish, todo))
        counts = {}
        for name, df, n in published:
            built[name] = df
            counts[name] = n
            if name != "raw_events":
                s.__dict__[MODEL_ATTRS[name]] = df
        tests = [t for t in quality.MODEL_TESTS if t.model in todo]
        now = [t for t in tests if t.parent is None or t.parent in built]
        pending += [t for t in tests if t not in now]
        ready = [t for t in pending if t.parent in built and t.model in built]
        pending = [t for t in pending if t not in ready]
        run = now + ready
        rows = quality.model_test_suite(built, run).collect() if run else []
        results += rows
        for r, t in zip(rows, run):
            tally = tallies.setdefault(t.model, [0, 0, 0])
            tally[0] += 1
            tally[1] += 0 if r["success"] else 1
            tally[2] += 1 if r["status"] == "fail" else 0
        for name in todo:
            if tallies.get(name, [0, 0, 0])[2]:
                blocked.add(name)
            row_counts[name] = counts[name]
    for name in row_counts:
        run_n, failed_n, errors = tallies.get(name, [0, 0, 0])
        statuses[name] = (position[name], name, "failed" if errors else "built", row_counts[name], run_n, failed_n, errors)
    checks_df = s.spark.createDataFrame(results) if results else None
    return sorted(statuses.values()), checks_df


def build_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild all models in dependency order with their tests; one status row per model."""
    s = Store(spark, tables_dir)
    statuses, _ = build_all(s, s.warehouse)
    return spark.createDataFrame(statuses, BUILD_SCHEMA)


# ---------------------------------------------------------------- one scheduled run


def _one_run(spark: SparkSession, tables_dir: str, batch_id: str) -> tuple[Warehouse, int]:
    feeds = Store(spark, tables_dir)
    wh = schedule.open_store(spark, run_dir(spark, "run"), feeds)
    return wh, schedule.run_until(wh, feeds, ingest.parse_batch_id(batch_id))


def process_batch(spark: SparkSession, tables_dir: str, batch_id: str = RUN_BATCH) -> DataFrame:
    """Run one scheduled batch end to end; returns the check results it recorded."""
    wh, run_id = _one_run(spark, tables_dir, batch_id)
    return wh.read("check_results").filter(F.col("run_id") == run_id)


def run_record(spark: SparkSession, tables_dir: str, batch_id: str = RUN_BATCH) -> DataFrame:
    """Run one batch and return the run history with its new row."""
    return _one_run(spark, tables_dir, batch_id)[0].read("run_log")
