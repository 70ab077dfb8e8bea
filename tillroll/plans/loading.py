"""Loading jobs: load a window as a unit, replay a backfill, keep the manifest and cursor.

Each job writes through a ``Warehouse`` under the cluster's shared folder.
Writes run in the order events, dimensions, manifest, cursor; the cursor moves
only after everything of its windows is committed, so a job that dies before
that is simply run again from the same cursor and converges to the same tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import seconds_between
from tillroll.operators import faults, ingest, models, quality
from tillroll.operators.runs import detectors_of
from tillroll.operators.staging import payload_text
from tillroll.plans.store import Store
from tillroll.sources.warehouse import Warehouse
from tillroll.functions.frames import beside

LOAD_BATCH = "20260329T003000Z"
WINDOW_START = datetime(2026, 3, 29, tzinfo=timezone.utc)
WINDOW_END = datetime(2026, 3, 29, 6, tzinfo=timezone.utc)
EVENTS_CURSOR = "events"


def _store(spark, tables_dir) -> Store:
    return Store(spark, tables_dir)


# ---------------------------------------------------------------- simple views


def delivery_window(spark: SparkSession, tables_dir: str, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Deliveries that arrived in ``(start, end]``."""
    return ingest.delivery_window(_store(spark, tables_dir).table("deliveries"), start, end)


def batch_customers(spark: SparkSession, tables_dir: str, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Customer records a window's events refer to."""
    s = _store(spark, tables_dir)
    return ingest.batch_customers(s.table("deliveries"), s.table("shoppers"), start, end)


def pack_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row as the raw envelope."""
    return ingest.pack_payload(_store(spark, tables_dir).table("deliveries"))


def delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clock lead and delivery lag per landed row."""
    d = _store(spark, tables_dir).table("deliveries")
    ahead = seconds_between("event_time", "sent_at")
    return d.select("event_id", "event_time", "sent_at", ahead.alias("clock_ahead_s"), (-ahead / 3600.0).alias("delivery_lag_h"))


def perturb_delivery(spark: SparkSession, tables_dir: str, seed: int = faults.SEED) -> DataFrame:
    """Send and arrival times for the raw table's events."""
    raw = _store(spark, tables_dir).raw
    ev = raw.select("event_id", "event_time", payload_text(F.try_parse_json("payload"), "device").alias("device"))
    return faults.perturb_delivery(ev, seed)


def choose_faults(spark: SparkSession, tables_dir: str, rate: float = 0.4, seed: int = faults.SEED) -> DataFrame:
    """Which fault each landed window gets in a drill."""
    return faults.choose_faults(_store(spark, tables_dir).table("deliveries"), rate, seed)


def fault_job(anomaly_type: str):
    """A job that injects one fault type into the whole landed table and records its report."""

    def job(spark: SparkSession, tables_dir: str, seed: int = faults.SEED) -> DataFrame:
        s = _store(spark, tables_dir)
        injected = faults.inject(s.table("deliveries"), anomaly_type, seed)
        s.warehouse.append("fault_reports", injected.report)
        return injected.table

    job.__name__ = f"fault_{anomaly_type}"
    job.__doc__ = f"Inject the {anomaly_type} fault into the landed events; its report goes to fault_reports."
    return job


fault_schema_new_column = fault_job("schema_new_column")
fault_schema_renamed_column = fault_job("schema_renamed_column")
fault_schema_type_change = fault_job("schema_type_change")
fault_null_burst = fault_job("null_burst")
fault_duplicate_burst = fault_job("duplicate_burst")
fault_price_spike = fault_job("price_spike")
fault_volume_drop = fault_job("volume_drop")
fault_clock_skew_future = fault_job("clock_skew_future")
fault_clock_skew_past = fault_job("clock_skew_past")


def fault_drill(spark: SparkSession, tables_dir: str, batch_id: str = "20260401T163000Z", seed: int = faults.SEED) -> DataFrame:
    """Force each fault type into one window and report which raw checks catch it.

    The window is read once and cached; each corrupted copy is landed and checked
    with the baseline of the clean raw table.  Nine small aggregates over one window.
    """
    s = _store(spark, tables_dir)
    start, end = ingest.window_of(batch_id)
    window = ingest.delivery_window(s.table("deliveries"), start, end).cache()
    baseline = quality.volume_baseline(s.raw, start, end).cache()
    out = None
    for t in faults.FAULTS:
        inj = faults.inject(window, t, seed)
        checks = quality.raw_batch_checks(quality.landed_batch(inj.table), baseline)
        failed = checks.agg(F.collect_set(F.when(~F.col("success"), F.col("check_name"))).alias("_failed"))
        row = beside(inj.report, failed).select(
            "anomaly_type", "rows_affected",
            F.array_sort(F.array_intersect("_failed", detectors_of(F.col("anomaly_type")))).alias("detected_by"),
        )
        out = row if out is None else out.unionByName(row)
    return out.select("anomaly_type", "rows_affected", (F.size("detected_by") > 0).alias("detected"), "detected_by")


# ---------------------------------------------------------------- loading into a warehouse


def open_warehouse(s: Store, purpose: str = "warehouse") -> Warehouse:
    """A warehouse whose raw table starts as the store's raw table, read in place."""
    wh = Warehouse.create(s.spark, purpose)
    wh.attach("raw_events", f"{s.dir.rstrip('/')}/raw_events.parquet")
    wh.attach("cursors", f"{s.dir.rstrip('/')}/cursors.parquet")
    return wh


def start_dimensions(wh: Warehouse, s: Store, until) -> None:
    """Customer and product tables as of ``until``, from the feeds delivered by then."""
    t = F.lit(until).cast("timestamp")
    wh.replace("customers", models.upsert_customers(s.table("shoppers").filter(F.col("delivered_at") <= t)))
    wh.replace("products", models.upsert_products(s.table("catalog").filter(F.col("delivered_at") <= t)))
    if not wh.exists("load_manifest"):
        empty = s.spark.createDataFrame(
            [], "batch_id string, window_start timestamp, window_end timestamp, rows_in_file long, "
                "rows_inserted long, duplicates_dropped long, loaded_at timestamp"
        )
        wh.replace("load_manifest", empty)


def load_window(wh: Warehouse, s: Store, batch_id: str, loaded_at=None) -> dict:
    """Load one window as a unit: raw events, customer and product upserts, manifest, cursor last.

    Repeating it inserts nothing: the raw anti join skips ids already loaded, the
    upserts are idempotent and the manifest adds 0 inserted rows.
    """
    start, end = ingest.window_of(batch_id)
    loaded_at = loaded_at or end + ingest.LOAD_DELAY
    window = ingest.delivery_window(s.table("deliveries"), start, end)
    t0, t1 = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    in_window = (F.col("delivered_at") > t0) & (F.col("delivered_at") <= t1)

    def load_raw() -> tuple[int, int]:
        rows = window.count()
        new = ingest.load_events(window, wh.read("raw_events"), batch_id, loaded_at)
        return rows, wh.append("raw_events", new).count()

    def load_customers() -> None:
        feed = s.table("shoppers").filter(in_window)
        wh.replace("customers", ingest.merge_customers(wh.read("customers"), feed, models.upsert_customers))

    def load_products() -> None:
        feed = s.table("catalog").filter(in_window)
        wh.replace("products", ingest.merge_products(wh.read("products"), feed, models.upsert_products))

    # The three tables are independent: their Spark jobs run concurrently.  The
    # manifest and then the cursor are written only after all three committed.
    with ThreadPoolExecutor(max_workers=3) as pool:
        raw_job = pool.submit(load_raw)
        dims = [pool.submit(load_customers), pool.submit(load_products)]
        rows_in_file, inserted = raw_job.result()
        for d in dims:
            d.result()

    entry = wh.spark.createDataFrame(
        [(batch_id, start, end, rows_in_file, inserted, rows_in_file - inserted, loaded_at)],
        "batch_id string, window_start timestamp, window_end timestamp, rows_in_file long, rows_inserted long, "
        "duplicates_dropped long, loaded_at timestamp",
    )
    wh.replace("load_manifest", ingest.upsert_manifest(wh.read("load_manifest"), entry))
    wh.replace("cursors", ingest.advance_watermark(wh.read("cursors"), EVENTS_CURSOR, end, loaded_at))
    return {"batch_id": batch_id, "rows_in_file": rows_in_file, "rows_inserted": inserted,
            "duplicates_dropped": rows_in_file - inserted}


LOAD_SCHEMA = "batch_id string, rows_in_file long, rows_inserted long, duplicates_dropped long"


def load_events(spark: SparkSession, tables_dir: str, batch_id: str = LOAD_BATCH, loaded_at=None) -> DataFrame:
    """Insert one delivery window into the raw table; returns the inserted rows as stored."""
    s = _store(spark, tables_dir)
    wh = open_warehouse(s)
    start, end = ingest.window_of(batch_id)
    new = ingest.load_events(ingest.delivery_window(s.table("deliveries"), start, end), wh.read("raw_events"), batch_id,
                             loaded_at or end + ingest.LOAD_DELAY)
    return wh.append("raw_events", new)


def load_batch(spark: SparkSession, tables_dir: str, batch_id: str = LOAD_BATCH) -> DataFrame:
    """Load one landed window as a unit and report its counts."""
    s = _store(spark, tables_dir)
    wh = open_warehouse(s)
    start, _ = ingest.window_of(batch_id)
    start_dimensions(wh, s, start)
    r = load_window(wh, s, batch_id)
    return spark.createDataFrame([(r["batch_id"], r["rows_in_file"], r["rows_inserted"], r["duplicates_dropped"])], LOAD_SCHEMA)


def advance_watermark(spark: SparkSession, tables_dir: str, name: str = EVENTS_CURSOR,
                      window_end=datetime(2026, 3, 29, 0, 30, tzinfo=timezone.utc),
                      now=datetime(2026, 3, 29, 0, 31, tzinfo=timezone.utc)) -> DataFrame:
    """The cursor table after moving one cursor forward."""
    s = _store(spark, tables_dir)
    wh = open_warehouse(s)
    return wh.replace("cursors", ingest.advance_watermark(wh.read("cursors"), name, window_end, now))


# Rows of landed deliveries loaded per commit of a replay.
REPLAY_CHUNK_ROWS = 50_000_000


def replay_chunks(deliveries: DataFrame, after, until, chunk_rows: int) -> list[tuple[datetime, datetime]]:
    """Consecutive window ranges ``(lo, hi]`` after ``after`` holding at most ``chunk_rows``
    delivered rows each (a single larger window is a chunk of its own).

    Only one row per 30-minute window reaches the driver, so the plan grows with the
    time span of the backfill, never with its volume.
    """
    d = deliveries if after is None else deliveries.filter(F.col("delivered_at") > F.lit(after).cast("timestamp"))
    if until is not None:
        d = d.filter(F.col("delivered_at") <= F.lit(until).cast("timestamp"))
    counts = ingest.window_counts(d).select("window_start", "window_end", "rows").orderBy("window_end").collect()
    chunks, lo, hi, rows = [], None, None, 0
    for w in counts:
        start = w["window_start"] if after is None else max(w["window_start"], after)
        if lo is not None and rows + w["rows"] > chunk_rows:
            chunks.append((lo, hi))
            lo, rows = None, 0
        lo = start if lo is None else lo
        hi, rows = w["window_end"], rows + w["rows"]
    if lo is not None:
        chunks.append((lo, hi))
    return chunks


def replay(wh: Warehouse, s: Store, chunk_rows: int = REPLAY_CHUNK_ROWS, until=None) -> None:
    """Replay every landed window after the events cursor, a chunk of windows per commit.

    Chunks are consecutive windows of at most ``chunk_rows`` delivered rows.  A chunk
    is loaded as one set-based step (first arrival window wins, then the smallest
    copy), committed, and only then does the cursor move to the chunk's last window
    end.  A stop at any point restarts from the cursor; a chunk that was committed
    but not yet recorded by the cursor inserts nothing the second time.
    """
    deliveries = s.table("deliveries")
    cursor = wh.read("cursors").filter(F.col("name") == EVENTS_CURSOR).select("value").first()
    lo = cursor["value"] if cursor else None
    for start, end in replay_chunks(deliveries, lo, until, chunk_rows):
        part = ingest.delivery_window(deliveries, start, end)
        new = ingest.replay_inserts(part, wh.read("raw_events"))
        stamped = wh.append("raw_events", new)
        entries = ingest.manifest_rows(part, stamped)
        wh.replace("load_manifest", ingest.upsert_manifest(wh.read("load_manifest"), entries))
        wh.replace("cursors", ingest.advance_watermark(wh.read("cursors"), EVENTS_CURSOR, end, end + ingest.LOAD_DELAY))


def backfill_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all landed deliveries into the raw table from its current cursor; the final raw table."""
    s = _store(spark, tables_dir)
    wh = open_warehouse(s, "backfill")
    start_dimensions(wh, s, datetime(1970, 1, 1, tzinfo=timezone.utc))
    wh.replace("cursors", wh.read("cursors").filter(F.col("name") != EVENTS_CURSOR))
    replay(wh, s)
    return wh.read("raw_events")


def load_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest after loading every window once, in order, from the raw table."""
    s = _store(spark, tables_dir)
    d = s.table("deliveries")
    entries = ingest.manifest_rows(d, ingest.replay_inserts(d, s.raw))
    return s.warehouse.replace("load_manifest", ingest.upsert_manifest(entries.limit(0), entries))
