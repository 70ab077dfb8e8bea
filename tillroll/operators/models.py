"""Core models over staged events and the landed dimension feeds.

"Latest row per key" is written as a grouped ``max`` over a struct whose first
fields are the ordering keys.  Unlike a ``row_number`` window, a grouped
aggregate combines map-side, so one very hot key (a null order id, a busy
customer) never has to fit in a single task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql import Window

from tillroll.functions.columns import local_day, week_start
from tillroll.functions.vocab import PRICE

ORDER_COLUMNS = [
    "order_id", "order_event_id", "customer_id", "session_id", "order_time", "amount",
    "currency", "line_count", "promo", "device", "channel", "_source_loaded_at", "_published_at",
]


def _ts(value: datetime | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str], columns: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, as a grouped aggregate."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(*columns)


def fct_orders(stg: DataFrame, as_of: datetime | str | Column) -> DataFrame:
    """Order facts: the latest-loaded ``order_placed`` event per order id (ties: larger event id).

    A null order id is one group, as in SQL ``distinct on``.
    """
    orders = stg.filter(F.col("event_type") == "order_placed").select(
        "order_id",
        F.col("loaded_at").alias("_source_loaded_at"),
        F.col("event_id").alias("order_event_id"),
        "customer_id", "session_id",
        F.col("event_time").alias("order_time"),
        "amount", "currency",
        F.size(F.try_variant_get(F.try_parse_json("items"), "$", "array<variant>")).cast("int").alias("line_count"),
        F.col("reason").alias("promo"),
        "device", "channel",
    )
    latest = latest_per_key(
        orders, "order_id", ["_source_loaded_at", "order_event_id"],
        [c for c in ORDER_COLUMNS if c != "_published_at"],
    )
    return latest.withColumn("_published_at", _ts(as_of)).select(*ORDER_COLUMNS)


def fct_refunds(stg: DataFrame, as_of: datetime | str | Column) -> DataFrame:
    """Refund facts: one row per ``refund_issued`` event, unknown orders and reasons kept."""
    return stg.filter(F.col("event_type") == "refund_issued").select(
        F.col("event_id").alias("refund_event_id"),
        "order_id",
        F.col("event_time").alias("refund_time"),
        "refund_amount", "reason",
        F.col("loaded_at").alias("_source_loaded_at"),
        _ts(as_of).alias("_published_at"),
    )


def sessions(stg: DataFrame) -> DataFrame:
    """Session rollup per non-null session id over all of its staged events.

    Owner, device and channel are the greatest non-null value by string order;
    funnel flags are independent ``bool_or``s on exact event types.  Events without a session
    are dropped after the rollup: a filter on staged ids before it would parse each payload again.
    """
    t = F.col("event_type")
    return (
        stg.groupBy("session_id")
        .agg(
            F.max("customer_id").alias("customer_id"),
            F.max("device").alias("device"),
            F.max("channel").alias("channel"),
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count("session_id").alias("events"),
            F.bool_or(t == "product_view").alias("viewed_product"),
            F.bool_or(t == "add_to_cart").alias("added_to_cart"),
            F.bool_or(t == "checkout_started").alias("started_checkout"),
            F.bool_or(t == "order_placed").alias("converted"),
            F.max("loaded_at").alias("_source_loaded_at"),
        )
        .filter(F.col("events") > 0)
    )


def customer_activity(sess: DataFrame, tz: str) -> DataFrame:
    """Sessions and converting sessions per customer and local week of session start."""
    return (
        sess.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", week_start(local_day("session_start", tz)).alias("activity_week"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("converted")).alias("converting_sessions"),
        )
    )


def upsert_customers(feed: DataFrame) -> DataFrame:
    """Current customers after applying the landed feed in ``delivered_at`` order.

    ``signup_at`` and ``loaded_at`` come from the earliest delivery of each id and
    never change; ``country`` and ``acquisition_channel`` are the latest
    delivery's values (an incoming null overwrites).  Order-independent, so any
    split of the feed into batches, or a repeat, gives the same table.
    """
    first = F.min(F.struct("delivered_at", "signup_at")).alias("_first")
    last = F.max(F.struct("delivered_at", "country", "acquisition_channel")).alias("_last")
    return feed.groupBy("customer_id").agg(first, last).select(
        "customer_id",
        F.col("_first.signup_at").alias("signup_at"),
        F.col("_last.country").alias("country"),
        F.col("_last.acquisition_channel").alias("acquisition_channel"),
        F.col("_first.delivered_at").alias("loaded_at"),
    )


def product_changes(feed: DataFrame) -> DataFrame:
    """Product feed rows that would be applied, with ``changed`` marking a new name, category or price.

    Rows without a price are rejected; identical rows count once.
    """
    rows = (
        feed.filter(F.col("price").isNotNull())
        .select("product_id", "name", "category", F.round(F.col("price").cast("decimal(20,6)"), 2).cast(PRICE).alias("price"), "delivered_at")
        .dropDuplicates()
    )
    w = Window.partitionBy("product_id").orderBy("delivered_at", "name", "category", "price")
    prev = F.lag(F.struct("name", "category", "price")).over(w)
    cur = F.struct("name", "category", "price")
    return rows.withColumn("changed", prev.isNull() | ~prev.eqNullSafe(cur))


def upsert_products(feed: DataFrame) -> DataFrame:
    """Current products: latest name, category and price; ``loaded_at`` moves on each change."""
    ch = product_changes(feed)
    agg = ch.groupBy("product_id").agg(
        F.max(F.struct("delivered_at", "name", "category", "price")).alias("_last"),
        F.max(F.when(F.col("changed"), F.col("delivered_at"))).alias("loaded_at"),
    )
    return agg.select(
        "product_id",
        F.col("_last.name").alias("name"),
        F.col("_last.category").alias("category"),
        F.col("_last.price").alias("price"),
        "loaded_at",
    )


def rejected_products(feed: DataFrame) -> DataFrame:
    """Product feed rows the product table cannot take (no price)."""
    return feed.filter(F.col("price").isNull())


def dim_products(products: DataFrame) -> DataFrame:
    """Product dimension: current products with ``name`` as ``product_name``."""
    return products.select("product_id", F.col("name").alias("product_name"), "category", "price")


def dim_customers(customers: DataFrame, sess: DataFrame, orders: DataFrame) -> DataFrame:
    """Every known customer with first-seen and first-order times and zero-filled totals.

    Sessions and orders are aggregated per customer before the joins, so each
    join is one row per customer on both sides.
    """
    s = sess.groupBy("customer_id").agg(
        F.min("session_start").alias("first_seen_at"), F.count(F.lit(1)).alias("sessions")
    )
    o = orders.groupBy("customer_id").agg(
        F.min("order_time").alias("first_order_at"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").alias("lifetime_revenue"),
    )
    return (
        customers.select("customer_id", "signup_at", "country", "acquisition_channel")
        .join(s, "customer_id", "left")
        .join(o, "customer_id", "left")
        .select(
            "customer_id", "signup_at", "country", "acquisition_channel", "first_seen_at", "first_order_at",
            F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce("lifetime_revenue", F.lit(0)).cast("decimal(18,2)").alias("lifetime_revenue"),
        )
    )


# Reference SQL (DuckDB dialect, over a view named ``raw_events``) for the core
# models, stating the same rules as the DataFrame code above; tests compare them.

STAGED_EVENTS_SQL = r"""
SELECT event_id, event_type, event_time, loaded_at,
       json_extract_string(payload, '$.session_id') AS session_id,
       json_extract_string(payload, '$.customer_id') AS customer_id,
       json_extract_string(payload, '$.device') AS device,
       json_extract_string(payload, '$.channel') AS channel,
       json_extract_string(payload, '$.order_id') AS order_id,
       json_extract_string(payload, '$.currency') AS currency,
       json_extract_string(payload, '$.reason') AS reason,
       CASE WHEN regexp_full_match(json_extract_string(payload, '$.amount'), '-?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(json_extract_string(payload, '$.amount') AS DECIMAL(18, 2)) END AS amount,
       CASE WHEN regexp_full_match(json_extract_string(payload, '$.refund_amount'), '-?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(json_extract_string(payload, '$.refund_amount') AS DECIMAL(18, 2)) END AS refund_amount,
       CASE WHEN json_valid(json_extract_string(payload, '$.items'))
             AND json_type(json_extract_string(payload, '$.items')) = 'ARRAY'
            THEN CAST(json_array_length(json_extract_string(payload, '$.items')) AS INTEGER) END AS line_count
FROM raw_events
WHERE json_valid(payload)
"""

SESSIONS_SQL = f"""
WITH stg AS ({STAGED_EVENTS_SQL})
SELECT session_id, max(customer_id) AS customer_id, max(device) AS device, max(channel) AS channel,
       min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       bool_or(event_type = 'product_view') AS viewed_product,
       bool_or(event_type = 'add_to_cart') AS added_to_cart,
       bool_or(event_type = 'checkout_started') AS started_checkout,
       bool_or(event_type = 'order_placed') AS converted,
       max(loaded_at) AS _source_loaded_at
FROM stg
WHERE session_id IS NOT NULL
GROUP BY session_id
"""

FCT_ORDERS_SQL = f"""
WITH stg AS ({STAGED_EVENTS_SQL})
SELECT order_id, event_id AS order_event_id, customer_id, session_id, event_time AS order_time, amount,
       currency, line_count, reason AS promo, device, channel, loaded_at AS _source_loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, event_id DESC) AS rn
      FROM stg WHERE event_type = 'order_placed')
WHERE rn = 1
"""

FCT_REFUNDS_SQL = f"""
WITH stg AS ({STAGED_EVENTS_SQL})
SELECT event_id AS refund_event_id, order_id, event_time AS refund_time, refund_amount, reason,
       loaded_at AS _source_loaded_at
FROM stg
WHERE event_type = 'refund_issued'
"""
