"""Tables that a delivery stream keeps in a lasting warehouse, and folding what its micro-batches wrote.

Every micro-batch appends one generation to each table and commits them together with its own number.
A micro-batch that is replayed after its commit is recognised by that number and skipped.  What a
table publishes is a merge of its generations, so folding them into one changes no published row.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import models, staging
from tillroll.session import prepare, run_dir
from tillroll.sources.tables import read_table
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming import deliveries as steps
from tillroll.streaming.jobs import delivery_stream, run_stream

#: The published tables; ``bucket_ids`` besides remembers which events each bucket has counted.
PUBLISHED = ["raw_events", "sessions", "fct_orders", "bucket_counts"]


class PublishedTables:
    """Raw events, sessions, order facts and 5-minute counts, kept current by a stream under ``root``."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str, deliveries_path: str | None = None):
        self.spark = prepare(spark)
        self.root = root.rstrip("/")
        self.path = deliveries_path or f"{tables_dir.rstrip('/')}/deliveries.parquet"
        self.wh = Warehouse.open(spark, f"{self.root}/tables")
        if not self.wh.version:
            self._start(tables_dir)

    def _start(self, tables_dir: str) -> None:
        wh = self.wh
        wh.attach("raw_events", f"{tables_dir.rstrip('/')}/raw_events.parquet")
        stg = staging.stg_events(read_table(self.spark, tables_dir, "raw_events"))
        wh.replace("sessions", models.sessions(stg))
        wh.replace("fct_orders", models.fct_orders(stg, datetime.now(timezone.utc)))
        ids = steps.bucket_pairs(self.spark.read.parquet(self.path).limit(0))
        wh.replace("bucket_ids", ids)
        wh.replace("bucket_counts", steps.bucket_partials(ids))
        wh.commit()

    def handle(self, batch: DataFrame, epoch: int) -> None:
        """Add one micro-batch to all tables, once."""
        wh = self.wh
        if epoch <= wh.marks.get("epoch", -1):
            return
        now = datetime.now(timezone.utc)
        stg = staging.stg_events(wh.append("raw_events", steps.raw_inserts(batch, wh.read("raw_events"), f"stream-{epoch:08d}", now)))
        wh.append("sessions", models.sessions(stg))
        wh.append("fct_orders", models.fct_orders(stg, now))
        added = wh.append("bucket_ids", steps.new_bucket_pairs(batch, wh.read("bucket_ids")))
        wh.append("bucket_counts", steps.bucket_partials(added))
        wh.marks["epoch"] = epoch
        wh.commit()

    def run(self, files_per_trigger: int | None = None) -> None:
        """Take in everything that has landed."""
        run_stream(delivery_stream(self.spark, self.path, files_per_trigger), self.handle, f"{self.root}/checkpoint")

    def _merged(self, table: str) -> DataFrame:
        """The rows that a table's generations stand for, in the form they are stored in."""
        rows = self.wh.read(table)
        if table == "sessions":
            return steps.merge_sessions(rows).select(*rows.columns)
        if table == "fct_orders":
            return models.latest_per_key(rows, "order_id", ["_source_loaded_at", "order_event_id"], rows.columns)
        if table == "bucket_counts":
            return rows.groupBy("bucket_start").agg(F.sum("events").alias("events"), F.sum("session_starts").alias("session_starts"))
        return rows

    def read(self, table: str) -> DataFrame:
        """A published table."""
        return steps.bucket_counts(self.wh.read(table)) if table == "bucket_counts" else self._merged(table)

    def fold(self) -> dict[str, int]:
        """Make each table one generation; returns how many it had.

        Readers switch to the new generations together, once all are complete, and whoever has
        opened the old ones can go on reading them.
        """
        before = {table: len(paths) for table, paths in self.wh.tables.items()}
        for table in self.wh.tables:
            if before[table] > 1:
                self.wh.replace(table, self._merged(table))
        self.wh.commit()
        return before


def compact_stream_tables(
    spark: SparkSession, tables_dir: str, root: str | None = None, deliveries_path: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Run the stream over all deliveries, fold its tables, and report their rows and generations."""
    tables = PublishedTables(spark, tables_dir, root or run_dir(spark, "published"), deliveries_path)
    tables.run(files_per_trigger)
    before = tables.fold()
    report = None
    for name in PUBLISHED:
        rows = tables.read(name)
        events = F.coalesce(F.sum("events"), F.lit(0)) if "events" in rows.columns else F.count("*")
        row = rows.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"), events.cast("bigint").alias("events")).withColumns(
            {"generations_before": F.lit(before[name]).cast("bigint"), "generations_after": F.lit(len(tables.wh.tables[name])).cast("bigint")}
        )
        report = row if report is None else report.unionByName(row)
    return report
