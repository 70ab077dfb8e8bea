"""Structured Streaming jobs over the landed delivery feed.

Each job reads the deliveries as a file stream and writes through a
``foreachBatch`` sink into per-micro-batch folders (``EpochTable``) under one
state folder, next to the stream's checkpoint:

* the checkpoint records which source files each micro-batch covered, so a
  restart resumes after the last committed micro-batch;
* a replayed micro-batch overwrites its own folders and compares only against
  micro-batches before it, so it never inserts a row twice;
* the published result is a view over the folders (a union, a sum of partial
  counts, or a merge of mergeable rollups), read by the returned DataFrame.

The stream processes files in arrival order, one or more per micro-batch
(``files_per_trigger``); within a micro-batch the earliest-delivered copy of an
event wins explicitly.  Jobs run with the ``availableNow`` trigger: they drain
what has landed and stop, which suits scheduled runs and tests alike; the same
sinks work with a processing-time trigger for a continuously running stream.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.vocab import LOCAL_TZ
from tillroll.operators import marts, models, staging
from tillroll.session import prepare, run_dir
from tillroll.sources.tables import read_table
from tillroll.streaming import deliveries as steps
from tillroll.streaming.epochs import EpochTable


def exact_glob(path: str) -> str:
    """``path`` spelled as a glob that matches exactly it.

    A file stream over a plain path takes that path as its base folder, so it
    cannot follow a single Parquet file; as a glob (its last character written as
    a one-character class) the same path may name a file or a folder.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def delivery_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landed deliveries at ``path`` (a Parquet file or folder) as a stream, with their batch schema."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(exact_glob(path))


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Drain everything available through ``handle`` and wait until the stream stops."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _state_dir(spark: SparkSession, purpose: str, state_dir: str | None) -> str:
    return (state_dir or run_dir(spark, purpose)).rstrip("/")


def _deliveries_path(tables_dir: str, deliveries_path: str | None) -> str:
    return deliveries_path or f"{tables_dir.rstrip('/')}/deliveries.parquet"


def _written(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _write_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """A start-of-stream table: written on the first run, reused by every restart."""
    if not _written(spark, path):
        build().write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- exactly one row per event id


def dedup_stream(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None,
    files_per_trigger: int | None = None, deliveries_path: str | None = None,
) -> DataFrame:
    """Exactly one row per non-null event id across the whole delivery stream: its first arrival."""
    prepare(spark)
    root = _state_dir(spark, "stream-dedup", state_dir)
    stream = delivery_stream(spark, _deliveries_path(tables_dir, deliveries_path), files_per_trigger)
    out = EpochTable(spark, f"{root}/events", stream.schema)

    def handle(batch: DataFrame, epoch: int) -> None:
        out.write(steps.new_events(batch, out.read(before=epoch)), epoch)

    run_stream(stream, handle, f"{root}/checkpoint")
    return out.read().drop("epoch")


# ---------------------------------------------------------------- 5-minute bucket counts


def bucket_count_stream(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None,
    files_per_trigger: int | None = None, deliveries_path: str | None = None,
) -> DataFrame:
    """Distinct events and session starts per 5-minute event-time bucket, late rows included."""
    prepare(spark)
    root = _state_dir(spark, "stream-buckets", state_dir)
    stream = delivery_stream(spark, _deliveries_path(tables_dir, deliveries_path), files_per_trigger)
    sample = steps.bucket_pairs(spark.createDataFrame([], stream.schema))
    pairs = EpochTable(spark, f"{root}/pairs", sample.schema)
    partials = EpochTable(spark, f"{root}/counts", steps.bucket_partials(sample).schema)

    def handle(batch: DataFrame, epoch: int) -> None:
        added = pairs.write(steps.new_bucket_pairs(batch, pairs.read(before=epoch)), epoch)
        partials.write(steps.bucket_partials(added), epoch)

    run_stream(stream, handle, f"{root}/checkpoint")
    return steps.bucket_counts(partials.read())


# ---------------------------------------------------------------- running daily revenue


def daily_revenue_stream(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None,
    files_per_trigger: int | None = None, deliveries_path: str | None = None, tz: str = LOCAL_TZ,
) -> DataFrame:
    """Orders, revenue and refunds per local day, kept current from the deduplicated stream."""
    prepare(spark)
    root = _state_dir(spark, "stream-daily", state_dir)
    stream = delivery_stream(spark, _deliveries_path(tables_dir, deliveries_path), files_per_trigger)
    events = EpochTable(spark, f"{root}/events", stream.schema)
    sample = steps.day_partials(spark.createDataFrame([], stream.schema), tz)
    partials = EpochTable(spark, f"{root}/days", sample.schema)

    def handle(batch: DataFrame, epoch: int) -> None:
        added = events.write(steps.new_events(batch, events.read(before=epoch)), epoch)
        partials.write(steps.day_partials(added, tz), epoch)

    run_stream(stream, handle, f"{root}/checkpoint")
    return steps.daily_totals(partials.read())


# ---------------------------------------------------------------- raw ingest and late updates


class RawIngest:
    """The raw table as a stream target: the table it started from plus one folder per micro-batch."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str):
        self.spark = spark
        self.base = read_table(spark, tables_dir, "raw_events")
        self.inserts = EpochTable(spark, f"{root}/raw", self.base.schema)

    def raw_before(self, epoch: int | None = None) -> DataFrame:
        return self.base.unionByName(self.inserts.read(before=epoch).drop("epoch"))

    def load(self, batch: DataFrame, epoch: int) -> DataFrame:
        """Insert one micro-batch; returns the rows it inserted, read back from their folder."""
        loaded_at = datetime.now(timezone.utc)
        rows = steps.raw_inserts(batch, self.raw_before(epoch), f"stream-{epoch:08d}", loaded_at)
        return self.inserts.write(rows, epoch)


def ingest_stream(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None,
    files_per_trigger: int | None = None, deliveries_path: str | None = None,
) -> DataFrame:
    """Load the delivery stream into the raw table, each micro-batch once; returns the raw table."""
    prepare(spark)
    root = _state_dir(spark, "stream-ingest", state_dir)
    stream = delivery_stream(spark, _deliveries_path(tables_dir, deliveries_path), files_per_trigger)
    raw = RawIngest(spark, tables_dir, root)
    run_stream(stream, raw.load, f"{root}/checkpoint")
    return raw.raw_before()


class LateUpdates:
    """Sessions, order and refund facts and the daily revenue mart, kept current per micro-batch.

    Facts are merge-on-read: the rollup of the starting raw table is written once,
    and each micro-batch writes the rollup of only the rows it inserted.  The
    current session table merges the session rollups; the current order facts
    keep the latest-loaded version of each order; refunds are appended.  The
    daily mart is rebuilt for the local days the micro-batch changed.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, root: str, tz: str = LOCAL_TZ):
        self.spark, self.tz = spark, tz
        self.raw = RawIngest(spark, tables_dir, root)
        self.customers = models.upsert_customers(read_table(spark, tables_dir, "shoppers"))
        start = datetime.now(timezone.utc)
        base_stg = staging.stg_events(self.raw.base)
        self.base_sessions = _write_once(spark, f"{root}/base/sessions", lambda: models.sessions(base_stg))
        self.base_orders = _write_once(spark, f"{root}/base/orders", lambda: models.fct_orders(base_stg, start))
        self.base_refunds = _write_once(spark, f"{root}/base/refunds", lambda: models.fct_refunds(base_stg, start))
        self.sessions = EpochTable(spark, f"{root}/sessions", self.base_sessions.schema)
        self.orders = EpochTable(spark, f"{root}/orders", self.base_orders.schema)
        self.refunds = EpochTable(spark, f"{root}/refunds", self.base_refunds.schema)
        sample = marts.daily_revenue(self.base_orders.limit(0), self.base_refunds.limit(0), self.customers, tz)
        self.daily = EpochTable(spark, f"{root}/daily_revenue", sample.schema)

    def current_sessions(self, through: int | None = None) -> DataFrame:
        parts = self.sessions.read(before=None if through is None else through + 1).drop("epoch")
        return steps.merge_sessions(self.base_sessions.unionByName(parts)).select(*self.base_sessions.columns)

    def current_orders(self, through: int | None = None) -> DataFrame:
        parts = self.orders.read(before=None if through is None else through + 1).drop("epoch")
        cols = self.base_orders.columns
        return models.latest_per_key(
            self.base_orders.unionByName(parts), "order_id", ["_source_loaded_at", "order_event_id"], cols
        )

    def current_refunds(self, through: int | None = None) -> DataFrame:
        parts = self.refunds.read(before=None if through is None else through + 1).drop("epoch")
        return self.base_refunds.unionByName(parts)

    def current_daily(self) -> DataFrame:
        """Latest rebuilt row of each day (days that the stream never changed, or left empty, are not listed)."""
        d = self.daily.read()
        cols = [c for c in d.columns if c != "epoch"]
        return models.latest_per_key(d, "day", ["epoch"], ["epoch", *cols]).select(*cols).where("orders is not null")

    def handle(self, batch: DataFrame, epoch: int) -> None:
        inserted = self.raw.load(batch, epoch)
        stg = staging.stg_events(inserted)
        as_of = datetime.now(timezone.utc)
        self.sessions.write(models.sessions(stg), epoch)
        new_orders = self.orders.write(models.fct_orders(stg, as_of), epoch)
        new_refunds = self.refunds.write(models.fct_refunds(stg, as_of), epoch)
        orders = self.current_orders(epoch)
        days = steps.changed_days(self.current_orders(epoch - 1), orders, new_orders, new_refunds, self.tz)
        mart = marts.daily_revenue(orders, self.current_refunds(epoch), self.customers, self.tz)
        # A day that lost its last order has no row in the mart; it is stored without values.
        mart = days.join(mart, "day", "left").select(*mart.columns)
        self.daily.write(mart, epoch)


def late_updates_stream(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None,
    files_per_trigger: int | None = None, deliveries_path: str | None = None, tz: str = LOCAL_TZ,
) -> LateUpdates:
    """Run the ingest stream with fact and mart upkeep after every micro-batch."""
    prepare(spark)
    root = _state_dir(spark, "stream-late", state_dir)
    stream = delivery_stream(spark, _deliveries_path(tables_dir, deliveries_path), files_per_trigger)
    job = LateUpdates(spark, tables_dir, root, tz)
    run_stream(stream, job.handle, f"{root}/checkpoint")
    return job


# ---------------------------------------------------------------- registered jobs


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table after streaming every landed delivery into it."""
    return ingest_stream(spark, tables_dir)


def stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event id over the whole delivery stream."""
    return dedup_stream(spark, tables_dir)


def stream_bucket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 5-minute bucket event and session-start counts over the delivery stream."""
    return bucket_count_stream(spark, tables_dir)


def stream_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running daily orders, revenue and refunds from the delivery stream."""
    return daily_revenue_stream(spark, tables_dir)


def stream_late_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session table kept current while late events stream in."""
    return late_updates_stream(spark, tables_dir).current_sessions()


def stream_order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order facts kept current by the late-update stream: latest-loaded event per order."""
    return late_updates_stream(spark, tables_dir).current_orders()


def stream_daily_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue mart rows the late-update stream rebuilt, latest per local day."""
    return late_updates_stream(spark, tables_dir).current_daily()
