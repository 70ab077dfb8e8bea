"""Ingestion: delivery windows, the raw envelope, first-load-wins inserts, upserts, manifest, cursor.

A delivery window is the 30-minute UTC interval ``(end - 30 min, end]`` on
``delivered_at``; its batch id is the end as ``YYYYMMDDTHHMMSSZ``.  The raw
table keeps four typed envelope columns and a JSON ``payload`` of every other
non-null field.

The insert of a window is an anti join against the raw table's ``event_id``
column.  A window is small and the raw table is large, so the window's ids are
broadcast into a semi join over that single column (the scan reads nothing
else), and only the few matches meet the window; above ``BROADCAST_ROWS`` ids
the plan falls back to a shuffle join.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DataType, DecimalType, DoubleType, FloatType, IntegralType, StringType, TimestampType,
)

from tillroll.functions.columns import batch_id_of, json_number_text, nulls_last_key, window_end_of
from tillroll.functions.vocab import CONTRACT_COLUMNS, ENVELOPE_COLUMNS

WINDOW_MINUTES = 30
LOAD_DELAY = timedelta(seconds=60)
RAW_COLUMNS = ["event_id", "event_type", "event_time", "sent_at", "batch_id", "loaded_at", "payload"]
KEY_COLUMNS = ["event_id", "event_type", "event_time"]

# Largest id set broadcast into the raw-table lookup.
BROADCAST_ROWS = 2_000_000


def parse_batch_id(batch_id: str) -> datetime:
    """The UTC window end a batch id names."""
    return datetime.strptime(batch_id, "%Y%m%dT%H%M%SZ").replace(tzinfo=timezone.utc)


def window_of(batch_id: str, minutes: int = WINDOW_MINUTES) -> tuple[datetime, datetime]:
    end = parse_batch_id(batch_id)
    return end - timedelta(minutes=minutes), end


def delivery_window(deliveries: DataFrame, start, end) -> DataFrame:
    """Rows delivered in ``(start, end]``, all copies and columns unchanged."""
    d = F.col("delivered_at")
    return deliveries.filter((d > F.lit(start).cast("timestamp")) & (d <= F.lit(end).cast("timestamp")))


def batch_customers(deliveries: DataFrame, shoppers: DataFrame, start, end) -> DataFrame:
    """Customer records a window's events refer to, delivered by the window end.

    A semi join keeps each qualifying customer row exactly as often as it occurs,
    however many events refer to it.
    """
    ids = delivery_window(deliveries, start, end).select("customer_id").filter(F.col("customer_id").isNotNull())
    feed = shoppers.filter(F.col("delivered_at") <= F.lit(end).cast("timestamp"))
    return feed.join(ids.distinct(), "customer_id", "left_semi").select(
        "customer_id", "signup_at", "country", "acquisition_channel", "delivered_at"
    )


# ---------------------------------------------------------------- payload


def json_string(text: Column) -> Column:
    """A JSON string literal of ``text``, escaped by ``to_json`` of a one-element array."""
    arr = F.to_json(F.array(text))
    return arr.substr(F.lit(2), F.length(arr) - 2)


def _value_json(c: Column, dtype: DataType) -> Column:
    """JSON text of one value: numbers without exponent where exact, strings escaped; null stays null."""
    if isinstance(dtype, (DoubleType, FloatType)):
        return json_number_text(c)
    if isinstance(dtype, (IntegralType, DecimalType)):
        return c.cast("string")
    if isinstance(dtype, BooleanType):
        return F.when(c, "true").when(~c, "false")
    if isinstance(dtype, TimestampType):
        return json_string(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    return F.when(c.isNotNull(), json_string(c if isinstance(dtype, StringType) else c.cast("string")))


def payload_column(df: DataFrame, exclude: list[str] | None = None) -> Column:
    """JSON object of every non-envelope column except ``delivered_at``; nulls and NaN omitted.

    Built from per-field fragments joined with ``concat_ws``, which skips the null
    fragments of absent values, so no JSON ``null`` is ever written.
    """
    skip = set(ENVELOPE_COLUMNS) | {"delivered_at"} | set(exclude or [])
    frags = []
    for f in df.schema.fields:
        if f.name in skip:
            continue
        value = _value_json(F.col(f.name), f.dataType)
        frags.append(F.concat(json_string(F.lit(f.name)), F.lit(":"), value))
    return F.concat(F.lit("{"), F.concat_ws(",", *frags), F.lit("}"))


def pack_payload(df: DataFrame) -> DataFrame:
    """Each landed row as the raw envelope: four typed columns and the JSON payload."""
    return df.select(*ENVELOPE_COLUMNS, payload_column(df).alias("payload"))


# ---------------------------------------------------------------- first-load-wins


def loadable(df: DataFrame) -> DataFrame:
    """Rows the raw table accepts: event id, type and time all set."""
    cond = F.lit(True)
    for c in KEY_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def first_copies(packed: DataFrame, lead: list[str] | None = None) -> DataFrame:
    """One envelope per event id: the smallest ``(lead..., sent_at, event_time, event_type, payload)``.

    ``sent_at`` sorts nulls last.  A grouped ``min`` over a struct combines map-side,
    so a burst of copies of one id never gathers in one task.
    """
    lead = lead or []
    order = [*[F.col(c) for c in lead], *nulls_last_key("sent_at"), F.col("event_time"), F.col("event_type"), F.col("payload")]
    names = [*lead, "_sent_null", "sent_at", "event_time", "event_type", "payload"]
    best = F.min(F.struct(*[c.alias(n) for c, n in zip(order, names)])).alias("_b")
    return packed.groupBy("event_id").agg(best).select(
        "event_id", *[F.col(f"_b.{n}").alias(n) for n in names if n != "_sent_null"]
    )


def unseen(
    candidates: DataFrame, existing: DataFrame, key: str | list[str] = "event_id", broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """``candidates`` whose ``key`` (one column or several) is not in ``existing``.

    Counts the candidate keys first; when they fit ``broadcast_rows`` they are
    broadcast into a semi join over the existing key columns, else a shuffle anti join.
    """
    cols = [key] if isinstance(key, str) else list(key)
    keys = candidates.select(*cols)
    if keys.count() <= broadcast_rows:
        seen = existing.select(*cols).join(F.broadcast(keys), cols, "left_semi")
        return candidates.join(seen, cols, "left_anti")
    return candidates.join(existing.select(*cols), cols, "left_anti")


def load_events(window_rows: DataFrame, raw: DataFrame, batch_id: str, loaded_at, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Rows one delivery window inserts into the raw table: one per new event id.

    Rows with a null key are rejected before packing; among the rest the smallest
    copy wins; ids already in ``raw`` are skipped.  Returned in the raw schema.
    """
    packed = pack_payload(loadable(window_rows))
    new = unseen(first_copies(packed), raw, broadcast_rows=broadcast_rows)
    return new.select(
        "event_id", "event_type", "event_time", "sent_at",
        F.lit(batch_id).alias("batch_id"), F.lit(loaded_at).cast("timestamp").alias("loaded_at"), "payload",
    )


def replay_inserts(deliveries: DataFrame, raw: DataFrame, minutes: int = WINDOW_MINUTES, load_delay: timedelta = LOAD_DELAY) -> DataFrame:
    """Rows that loading every window of ``deliveries`` in window order would insert."""
    tagged = deliveries.withColumn("window_end", window_end_of("delivered_at", minutes))
    return window_inserts(tagged, raw, load_delay)


def window_inserts(rows: DataFrame, raw: DataFrame, load_delay: timedelta = LOAD_DELAY) -> DataFrame:
    """Rows that loading many windows in order would insert; ``window_end`` says which window a row belongs to.

    First load wins across windows, so an id is inserted by the earliest window
    where a loadable copy arrives, with that window's smallest copy.  This is one
    grouped aggregate keyed by event id with the window end leading the order,
    followed by one anti join against ``raw``; no loop over windows.
    """
    rows = loadable(rows)
    packed = rows.select(*ENVELOPE_COLUMNS, payload_column(rows, ["window_end"]).alias("payload"), "window_end")
    best = first_copies(packed, lead=["window_end"])
    new = best.join(raw.select("event_id"), "event_id", "left_anti")
    return new.select(
        "event_id", "event_type", "event_time", "sent_at",
        batch_id_of("window_end").alias("batch_id"),
        (F.col("window_end") + F.expr(f"INTERVAL {int(load_delay.total_seconds())} SECONDS")).alias("loaded_at"),
        "payload",
    )


def window_counts(deliveries: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Per delivery window holding a row: batch id, bounds and all its rows (copies and null keys)."""
    end = window_end_of("delivered_at", minutes)
    return deliveries.groupBy(end.alias("window_end")).agg(F.count(F.lit(1)).alias("rows")).select(
        batch_id_of("window_end").alias("batch_id"),
        (F.col("window_end") - F.expr(f"INTERVAL {minutes} MINUTES")).alias("window_start"),
        "window_end", F.col("rows").cast("bigint").alias("rows"),
    )


def late_arrivals(deliveries: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Per delivery window, the share of rows that came later than half an hour, a day and 60 hours after they were sent and after their event."""
    shares = []
    for name, column in (("sent", "sent_at"), ("event", "event_time")):
        late = F.unix_micros("delivered_at") - F.unix_micros(column)
        for label, minutes_late in (("30m", 30), ("24h", 24 * 60), ("60h", 60 * 60)):
            over = F.count_if(late > minutes_late * 60_000_000)
            shares.append(F.try_divide(over.cast("double"), F.count(column)).alias(f"{name}_over_{label}"))
    end = window_end_of("delivered_at", minutes).alias("window_end")
    per_window = deliveries.groupBy(end).agg(F.count("*").alias("rows"), *shares)
    start = (F.col("window_end") - F.expr(f"INTERVAL {minutes} MINUTES")).alias("window_start")
    return per_window.select(batch_id_of("window_end").alias("batch_id"), start, "*").select("batch_id", "window_start", *per_window.columns)


# The same in DuckDB's dialect, over a view named ``deliveries``.
LATE_ARRIVALS_SQL = """
WITH d AS (SELECT *, delivered_at - sent_at AS s, delivered_at - event_time AS e, ceil(epoch_us(delivered_at) / 1800000000) AS w FROM deliveries)
SELECT strftime(make_timestamp(CAST(w * 1800000000 AS BIGINT)), '%Y%m%dT%H%M%SZ') AS batch_id, count(*) AS rows,
       avg(CAST(s > INTERVAL 30 MINUTES AS INT)) AS sent_over_30m, avg(CAST(s > INTERVAL 24 HOURS AS INT)) AS sent_over_24h,
       avg(CAST(s > INTERVAL 60 HOURS AS INT)) AS sent_over_60h, avg(CAST(e > INTERVAL 30 MINUTES AS INT)) AS event_over_30m,
       avg(CAST(e > INTERVAL 24 HOURS AS INT)) AS event_over_24h, avg(CAST(e > INTERVAL 60 HOURS AS INT)) AS event_over_60h
FROM d GROUP BY w
"""


def manifest_rows(deliveries: DataFrame, inserted: DataFrame, minutes: int = WINDOW_MINUTES, load_delay: timedelta = LOAD_DELAY) -> DataFrame:
    """Manifest rows of loaded windows: rows in file, rows inserted (raw rows carrying the
    batch id), duplicates dropped, loaded at the window end plus the load delay."""
    return manifest_of(window_counts(deliveries, minutes), inserted, load_delay)


def manifest_of(counts: DataFrame, inserted: DataFrame, load_delay: timedelta = LOAD_DELAY) -> DataFrame:
    """The same from the windows' counts (see ``window_counts``)."""
    ins = inserted.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_inserted"))
    j = counts.join(ins, "batch_id", "left")
    inserted_n = F.coalesce(F.col("rows_inserted"), F.lit(0)).cast("bigint")
    return j.select(
        "batch_id", "window_start", "window_end",
        F.col("rows").alias("rows_in_file"), inserted_n.alias("rows_inserted"),
        (F.col("rows") - inserted_n).alias("duplicates_dropped"),
        (F.col("window_end") + F.expr(f"INTERVAL {int(load_delay.total_seconds())} SECONDS")).alias("loaded_at"),
    )


def upsert_manifest(manifest: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge manifest rows by batch id: a reload adds its inserted rows and moves ``loaded_at``;
    the window and the first load's file count and duplicates stay."""
    old = manifest.alias("o")
    new = batch.alias("n")
    j = old.join(new, F.col("o.batch_id") == F.col("n.batch_id"), "full_outer")
    first = F.col("o.batch_id").isNull()

    def pick(c):
        return F.when(first, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}"))

    return j.select(
        F.coalesce("o.batch_id", "n.batch_id").alias("batch_id"),
        pick("window_start").alias("window_start"), pick("window_end").alias("window_end"),
        pick("rows_in_file").alias("rows_in_file"),
        (F.coalesce("o.rows_inserted", F.lit(0)) + F.coalesce("n.rows_inserted", F.lit(0))).cast("bigint").alias("rows_inserted"),
        pick("duplicates_dropped").alias("duplicates_dropped"),
        F.coalesce("n.loaded_at", "o.loaded_at").alias("loaded_at"),
    )


def loaded_batches(raw: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Manifest rows of the batches that a raw table was loaded from; what was dropped then is not known."""
    end = F.to_timestamp("batch_id", "yyyyMMdd'T'HHmmss'Z'")
    return raw.groupBy("batch_id").agg(F.count("*").alias("n"), F.max("loaded_at").alias("loaded_at")).select(
        "batch_id", (end - F.expr(f"INTERVAL {minutes} MINUTES")).alias("window_start"), end.alias("window_end"),
        F.lit(None).cast("bigint").alias("rows_in_file"), F.col("n").alias("rows_inserted"),
        F.lit(None).cast("bigint").alias("duplicates_dropped"), "loaded_at",
    )


def advance_watermark(cursors: DataFrame, name: str, window_end, now) -> DataFrame:
    """The cursor table with ``name`` moved forward to ``window_end`` (never back), stamped ``now``."""
    upd = cursors.sparkSession.range(1).select(
        F.lit(name).alias("name"), F.lit(window_end).cast("timestamp").alias("_end"), F.lit(now).cast("timestamp").alias("_now")
    )
    j = cursors.join(upd, "name", "full_outer")
    hit = F.col("_end").isNotNull()
    return j.select(
        "name",
        F.when(hit, F.greatest(F.col("value"), F.col("_end"))).otherwise(F.col("value")).alias("value"),
        F.when(hit, F.col("_now")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


# ---------------------------------------------------------------- dimension upserts


def merge_customers(current: DataFrame, feed: DataFrame, upsert) -> DataFrame:
    """Apply a later feed slice to the customer table: new ids inserted; country and channel
    of known ids replaced by the slice's latest values; signup and first load kept."""
    new = upsert(feed).alias("n")
    old = current.alias("o")
    j = old.join(new, F.col("o.customer_id") == F.col("n.customer_id"), "full_outer")
    seen = F.col("n.customer_id").isNotNull()
    return j.select(
        F.coalesce("o.customer_id", "n.customer_id").alias("customer_id"),
        F.coalesce("o.signup_at", "n.signup_at").alias("signup_at"),
        F.when(seen, F.col("n.country")).otherwise(F.col("o.country")).alias("country"),
        F.when(seen, F.col("n.acquisition_channel")).otherwise(F.col("o.acquisition_channel")).alias("acquisition_channel"),
        F.when(F.col("o.customer_id").isNotNull(), F.col("o.loaded_at")).otherwise(F.col("n.loaded_at")).alias("loaded_at"),
    )


def merge_products(current: DataFrame, feed: DataFrame, upsert) -> DataFrame:
    """Apply a later feed slice to the product table.

    The current row re-enters as a feed row at its ``loaded_at``, so the change
    detection of ``upsert`` sees the slice's rows against the current values.
    """
    as_feed = current.select("product_id", "name", "category", "price", F.col("loaded_at").alias("delivered_at"))
    return upsert(as_feed.unionByName(feed.select("product_id", "name", "category", "price", "delivered_at")))


# ---------------------------------------------------------------- landing


def landed_shape(deliveries: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Per window: its row count and which drift columns hold a value there."""
    end = window_end_of("delivered_at", minutes)
    return deliveries.groupBy(end.alias("window_end")).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count("amount") > 0).alias("has_amount"),
        (F.count("coupon_code") > 0).alias("has_coupon_code"),
        (F.count("order_total") > 0).alias("has_order_total"),
    )


def shape_columns(has_amount: bool, has_coupon: bool, has_total: bool) -> list[str]:
    """Landed columns for a window shape (see ``quality.landed_columns``)."""
    cols = list(CONTRACT_COLUMNS)
    if has_total and not has_amount:
        cols.remove("amount")
    if has_coupon:
        cols.append("coupon_code")
    if has_total:
        cols.append("order_total")
    return cols


def utc_day(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd")
