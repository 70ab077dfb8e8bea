"""Per-micro-batch steps over the delivery stream.

A delivery stream arrives at least once and out of order.  Every step here takes
one micro-batch as a plain DataFrame plus what earlier micro-batches already
wrote, and returns only what this micro-batch adds, so the sink can write it
as that micro-batch's own folder (see ``epochs``).

All per-key choices are grouped ``min``/``max`` aggregates over a struct whose
first fields are the ordering keys: they combine map-side, so a burst of copies
of one event id, or one very busy customer, never gathers in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import local_day, nulls_last_key
from tillroll.functions.vocab import ENVELOPE_COLUMNS, MONEY
from tillroll.operators import ingest

BUCKET_SECONDS = 300
SESSION_START = "session_start"

# Columns of the per-bucket and per-day partial results one micro-batch writes.
BUCKET_PAIR_COLUMNS = ["bucket_start", "event_id", "kind"]
BUCKET_PARTIAL_COLUMNS = ["bucket_start", "events", "session_starts"]
DAY_PARTIAL_COLUMNS = ["day", "orders", "gross_revenue", "refunds", "refunded_amount"]


def first_arrivals(rows: DataFrame) -> DataFrame:
    """One row per non-null event id: its earliest-delivered copy, all columns.

    Ties go to the smallest ``sent_at``, then ``event_time``, then ``event_type``,
    nulls last.
    """
    head = ["delivered_at", "sent_at", "event_time", "event_type"]
    order = [F.col("delivered_at"), *nulls_last_key("sent_at", "event_time", "event_type")]
    names = ["delivered_at", "_sn", "sent_at", "_tn", "event_time", "_yn", "event_type"]
    rest = [c for c in rows.columns if c not in head and c != "event_id"]
    best = F.min(F.struct(*[c.alias(n) for c, n in zip(order, names)], *[F.col(c) for c in rest])).alias("_b")
    return (
        rows.filter(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(best)
        .select("event_id", *[F.col(f"_b.{c}").alias(c) for c in rows.columns if c != "event_id"])
        .select(*rows.columns)
    )


def new_events(batch: DataFrame, published: DataFrame) -> DataFrame:
    """First arrivals of this micro-batch whose id no earlier micro-batch published."""
    return ingest.unseen(first_arrivals(batch), published.select("event_id")).select(*batch.columns)


def raw_inserts(batch: DataFrame, raw_now: DataFrame, batch_id: str, loaded_at) -> DataFrame:
    """Raw-table rows one micro-batch inserts: loadable rows, packed, first arrival per id, ids not yet loaded."""
    ok = ingest.loadable(batch)
    packed = ok.select(*ENVELOPE_COLUMNS, "delivered_at", ingest.payload_column(batch).alias("payload"))
    best = ingest.first_copies(packed, lead=["delivered_at"])
    return ingest.unseen(best, raw_now).select(
        "event_id", "event_type", "event_time", "sent_at",
        F.lit(batch_id).alias("batch_id"), F.lit(loaded_at).cast("timestamp").alias("loaded_at"), "payload",
    )


def bucket_start(ts) -> F.Column:
    """Start of the epoch-aligned 5-minute bucket holding ``ts``."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    period = BUCKET_SECONDS * 1_000_000
    return F.timestamp_micros(F.floor(micros / period).cast("long") * period)


def bucket_pairs(batch: DataFrame) -> DataFrame:
    """Distinct (bucket, event id, kind) of a micro-batch; kind ``event`` for every row
    and ``session_start`` for session starts, so each count is a count of distinct ids."""
    valid = batch.filter(F.col("event_id").isNotNull() & F.col("event_time").isNotNull()).select(
        bucket_start("event_time").alias("bucket_start"), "event_id", "event_type"
    )
    events = valid.select("bucket_start", "event_id", F.lit("event").alias("kind"))
    starts = valid.filter(F.col("event_type") == SESSION_START).select(
        "bucket_start", "event_id", F.lit(SESSION_START).alias("kind")
    )
    return events.unionByName(starts).distinct()


def new_bucket_pairs(batch: DataFrame, seen: DataFrame) -> DataFrame:
    return ingest.unseen(bucket_pairs(batch), seen.select(*BUCKET_PAIR_COLUMNS), BUCKET_PAIR_COLUMNS)


def bucket_partials(pairs: DataFrame) -> DataFrame:
    """Counts a micro-batch adds to each bucket."""
    return pairs.groupBy("bucket_start").agg(
        F.count_if(F.col("kind") == "event").alias("events"),
        F.count_if(F.col("kind") == SESSION_START).alias("session_starts"),
    )


def bucket_counts(partials: DataFrame) -> DataFrame:
    """Final per-bucket counts: the sum of every micro-batch's additions."""
    return partials.groupBy("bucket_start").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.sum("session_starts").cast("bigint").alias("session_starts"),
    ).select(
        "bucket_start",
        (F.col("bucket_start") + F.expr(f"INTERVAL {BUCKET_SECONDS} SECONDS")).alias("bucket_end"),
        "events", "session_starts",
    )


def day_partials(events: DataFrame, tz: str) -> DataFrame:
    """Order and refund totals newly arrived events add to each local day.

    Money is summed as two-decimal decimals, so the totals do not depend on how
    the rows were split across micro-batches or tasks.
    """
    t = F.col("event_type")
    is_order, is_refund = t == "order_placed", t == "refund_issued"
    return (
        events.filter((is_order | is_refund) & F.col("event_time").isNotNull())
        .groupBy(local_day("event_time", tz).alias("day"))
        .agg(
            F.count_if(is_order).alias("orders"),
            F.sum(F.when(is_order, F.col("amount").cast(MONEY))).alias("gross_revenue"),
            F.count_if(is_refund).alias("refunds"),
            F.sum(F.when(is_refund, F.col("refund_amount").cast(MONEY))).alias("refunded_amount"),
        )
    )


def daily_totals(partials: DataFrame) -> DataFrame:
    """Final per-day totals over every micro-batch's additions; absent amounts are zero."""
    zero = F.lit(0).cast(MONEY)
    agg = partials.groupBy("day").agg(
        F.sum("orders").alias("orders"),
        F.coalesce(F.sum("gross_revenue"), zero).alias("gross"),
        F.sum("refunds").alias("refunds"),
        F.coalesce(F.sum("refunded_amount"), zero).alias("refunded"),
    )
    return agg.select(
        "day",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("gross").cast("double").alias("gross_revenue"),
        F.col("refunds").cast("bigint").alias("refunds"),
        F.col("refunded").cast("double").alias("refunded_amount"),
        (F.col("gross") - F.col("refunded")).cast("double").alias("net_revenue"),
    )


def merge_sessions(partials: DataFrame) -> DataFrame:
    """Fold session rollups of disjoint event sets into one row per session.

    Every session measure is a min, max, count or any over its events, so rollups
    of disjoint event sets combine exactly: the merged row equals the rollup of
    all of the session's events.
    """
    return partials.groupBy("session_id").agg(
        F.max("customer_id").alias("customer_id"),
        F.max("device").alias("device"),
        F.max("channel").alias("channel"),
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").cast("bigint").alias("events"),
        F.bool_or("viewed_product").alias("viewed_product"),
        F.bool_or("added_to_cart").alias("added_to_cart"),
        F.bool_or("started_checkout").alias("started_checkout"),
        F.bool_or("converted").alias("converted"),
        F.max("_source_loaded_at").alias("_source_loaded_at"),
    )


# Reference SQL (DuckDB dialect, over a view named ``deliveries``) stating the final
# result of each stream as one batch query; tests compare the streams with them.

FIRST_ARRIVALS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY delivered_at, sent_at NULLS LAST, event_time NULLS LAST, event_type NULLS LAST) AS rn
  FROM deliveries
  WHERE event_id IS NOT NULL)
WHERE rn = 1
"""

BUCKET_COUNTS_SQL = """
SELECT make_timestamp(b * 300000000) AS bucket_start,
       make_timestamp((b + 1) * 300000000) AS bucket_end,
       count(DISTINCT event_id) AS events,
       count(DISTINCT event_id) FILTER (WHERE event_type = 'session_start') AS session_starts
FROM (SELECT event_id, event_type, CAST(floor(epoch_us(event_time) / 300000000) AS BIGINT) AS b
      FROM deliveries
      WHERE event_id IS NOT NULL AND event_time IS NOT NULL)
GROUP BY b
"""

DAILY_TOTALS_SQL = f"""
WITH firsts AS ({FIRST_ARRIVALS_SQL})
SELECT day, orders, gross_revenue, refunds, refunded_amount, gross_revenue - refunded_amount AS net_revenue
FROM (
  SELECT CAST(timezone('America/New_York', event_time) AS DATE) AS day,
         count(*) FILTER (WHERE event_type = 'order_placed') AS orders,
         coalesce(sum(amount) FILTER (WHERE event_type = 'order_placed'), 0) AS gross_revenue,
         count(*) FILTER (WHERE event_type = 'refund_issued') AS refunds,
         coalesce(sum(refund_amount) FILTER (WHERE event_type = 'refund_issued'), 0) AS refunded_amount
  FROM firsts
  WHERE event_type IN ('order_placed', 'refund_issued') AND event_time IS NOT NULL
  GROUP BY 1)
"""


def changed_days(before: DataFrame, after: DataFrame, new_orders: DataFrame, new_refunds: DataFrame, tz: str) -> DataFrame:
    """Local days whose revenue row may differ once new order versions and refunds are in.

    ``before`` and ``after`` are all order facts without and with the new ones.  Besides the days of
    the new rows, these are the days that replaced versions leave, and the old and new days of the
    first order of every customer concerned.
    """
    ids = new_orders.select(F.col("order_id").alias("_id")).distinct()
    replaced = before.join(ids, F.col("order_id").eqNullSafe(F.col("_id")), "left_semi")
    placed = new_orders.select("customer_id", "order_time").unionByName(replaced.select("customer_id", "order_time"))
    concerned = placed.select("customer_id").distinct()
    times = [placed.select("order_time"), new_refunds.select(F.col("refund_time").alias("order_time"))]
    for orders in (before, after):
        own = orders.select("customer_id", "order_time").join(concerned, "customer_id", "left_semi")
        times.append(own.groupBy("customer_id").agg(F.min("order_time").alias("order_time")).select("order_time"))
    every = times[0]
    for more in times[1:]:
        every = every.unionByName(more)
    return every.select(local_day("order_time", tz).alias("day")).where("day is not null").distinct()
