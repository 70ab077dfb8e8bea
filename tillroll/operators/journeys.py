"""Paths to an order: the channels that led to it, the carts left behind, the products that sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.vocab import MONEY
from tillroll.operators.models import FCT_ORDERS_SQL, SESSIONS_SQL


def with_next_order(rows: DataFrame, at: str, orders: DataFrame) -> DataFrame:
    """``rows`` with ``next_order_time``: their customer's first order at or after the timestamp ``at``, or null.

    The next order is looked up among those of the same UTC day first, then among the first orders of
    later days.  So even a customer with a large share of all traffic is spread over one group per day.
    """
    asked = rows.select("customer_id", F.to_date(at).alias("day"), F.col(at).alias("at"), F.struct("*").alias("row"))
    times = orders.where("customer_id is not null and order_time is not null").select(
        "customer_id", F.to_date("order_time").alias("day"), F.col("order_time").alias("at"), F.col("order_time").alias("ordered")
    ).distinct()
    both = asked.unionByName(times, allowMissingColumns=True)
    later_that_day = Window.partitionBy("customer_id", "day").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    same_day = both.where("customer_id is not null").withColumn("next", F.min("ordered").over(later_that_day)).where("row is not null")

    later_days = Window.partitionBy("customer_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = both.groupBy("customer_id", "day").agg(F.min("ordered").alias("first")).withColumn("later", F.min("first").over(later_days))
    found = same_day.join(days.select("customer_id", "day", "later"), ["customer_id", "day"]).select("row.*", F.coalesce("next", "later").alias("next_order_time"))
    nobody = rows.where("customer_id is null").withColumn("next_order_time", F.lit(None).cast("timestamp"))
    return found.unionByName(nobody)


def order_touches(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Each customer's sessions with ``order_time``, the first order at or after their start; others are left out."""
    visits = sessions.where("customer_id is not null and session_start is not null").select("customer_id", "session_id", "session_start", "channel")
    return with_next_order(visits, "session_start", orders).where("next_order_time is not null").withColumnRenamed("next_order_time", "order_time")


def channel_attribution(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and revenue credited to the channels of the sessions since the customer's order before.

    The first and the last of these sessions get the whole order in one column each; in the shared columns all
    get equal parts.  An order without such a session is credited to its own channel.
    """
    touches = order_touches(sessions, orders)
    at = ["customer_id", "order_time"]
    edge = F.struct("session_start", "session_id", "channel")
    ends = touches.groupBy(at).agg(F.count("*").alias("touches"), F.min(edge)["channel"].alias("first"), F.max(edge)["channel"].alias("last"))
    placed = orders.where("customer_id is not null").groupBy(*at, "channel").agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue")
    )
    led_to = placed.join(ends, at, "left")
    alone = led_to.where("touches is null").select(
        "channel", F.col("orders").alias("first_touch"), F.col("orders").alias("last_touch"), F.col("orders").cast("double").alias("shared"),
        F.col("revenue").cast("double").alias("money"),
    )
    together = led_to.where("touches is not null").groupBy(*at, "touches", "first", "last").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    nothing = [F.lit(0).alias("first_touch"), F.lit(0).alias("last_touch"), F.lit(0.0).alias("shared"), F.lit(0.0).alias("money")]
    first = together.select(F.col("first").alias("channel"), F.col("orders").alias("first_touch"), *nothing[1:])
    last = together.select(F.col("last").alias("channel"), nothing[0], F.col("orders").alias("last_touch"), *nothing[2:])
    share = F.col("n") / F.col("touches")
    parts = touches.groupBy(*at, "channel").agg(F.count("*").alias("n")).join(together, at).select(
        "channel", *nothing[:2], (share * F.col("orders")).alias("shared"), (share * F.col("revenue").cast("double")).alias("money")
    )
    credit = alone.unionAll(first).unionAll(last).unionAll(parts)
    return credit.groupBy("channel").agg(
        F.sum("first_touch").cast("bigint").alias("first_touch_orders"), F.sum("last_touch").cast("bigint").alias("last_touch_orders"),
        F.sum("shared").alias("shared_orders"), F.sum("money").alias("shared_revenue"),
    )


# The same in DuckDB's dialect, over a view named ``raw_events``; tests compare the two.
CHANNEL_ATTRIBUTION_SQL = f"""
WITH facts AS ({FCT_ORDERS_SQL}), visits AS ({SESSIONS_SQL}),
o AS (SELECT *, (SELECT max(p.order_time) FROM facts p WHERE p.customer_id = f.customer_id AND p.order_time < f.order_time) AS before
      FROM facts f WHERE customer_id IS NOT NULL),
t AS (SELECT o.order_event_id, o.amount, s.channel,
             row_number() OVER (PARTITION BY order_event_id ORDER BY session_start, s.session_id) AS nth,
             count(*) OVER (PARTITION BY order_event_id) AS n
      FROM o JOIN visits s ON s.customer_id = o.customer_id AND session_start <= order_time AND (before IS NULL OR session_start > before)),
credit AS (
  SELECT channel, CAST(nth = 1 AS INT) AS f, CAST(nth = n AS INT) AS l, 1.0 / n AS part, coalesce(amount, 0) AS amount FROM t
  UNION ALL
  SELECT channel, 1, 1, 1.0, coalesce(amount, 0) FROM o WHERE order_event_id NOT IN (SELECT order_event_id FROM t))
SELECT channel, CAST(sum(f) AS BIGINT) AS first_touch_orders, CAST(sum(l) AS BIGINT) AS last_touch_orders,
       sum(CAST(part AS DOUBLE)) AS shared_orders, sum(CAST(part AS DOUBLE) * CAST(amount AS DOUBLE)) AS shared_revenue
FROM credit GROUP BY channel
"""


def abandoned_carts(stg: DataFrame, sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions that filled a cart without an order, with what was in it and when their customer ordered next."""
    left = sessions.where("added_to_cart and not converted").select("session_id", "customer_id", "device", "channel", "session_end")
    value = F.col("quantity") * F.col("unit_price")
    carts = stg.where("event_type = 'add_to_cart'").groupBy("session_id").agg(F.count_distinct("product_id").alias("products"), F.sum(value).alias("value"))
    after = left.withColumn("after", F.timestamp_micros(F.unix_micros("session_end") + 1))  # an order at the very end is not a later one
    return with_next_order(after, "after", orders).join(carts, "session_id").select(
        *left.columns, "products", F.coalesce("value", F.lit(0)).cast(MONEY).alias("cart_value"), "next_order_time"
    )


def product_conversion(stg: DataFrame, items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """In how many sessions each product was viewed, put in a cart and ordered."""
    seen = stg.where(F.col("event_type").isin("product_view", "add_to_cart")).select("product_id", "session_id", F.col("event_type").alias("step"))
    sold = items.select("order_event_id", "product_id").join(orders.select("order_event_id", "session_id"), "order_event_id")
    steps = seen.unionByName(sold.select("product_id", "session_id", F.lit("order").alias("step"))).where("product_id is not null and session_id is not null")
    counts = steps.distinct().groupBy("product_id").agg(
        *[F.count_if(F.col("step") == step).alias(name) for step, name in (("product_view", "views"), ("add_to_cart", "carts"), ("order", "orders"))]
    )
    viewed, ordered = F.coalesce("views", F.lit(0)), F.coalesce("orders", F.lit(0))
    return products.join(counts, "product_id", "left").select(
        "product_id", "product_name", "category", viewed.alias("view_sessions"), F.coalesce("carts", F.lit(0)).alias("cart_sessions"),
        ordered.alias("order_sessions"), F.try_divide(ordered.cast("double"), viewed).alias("view_to_order_rate"),
    )


# The same in DuckDB's dialect, over views named like the models.
ABANDONED_CARTS_SQL = """
SELECT s.session_id, s.customer_id, s.device, s.channel, s.session_end, count(DISTINCT product_id) AS products,
       coalesce(sum(quantity * unit_price), 0) AS cart_value,
       (SELECT min(order_time) FROM fct_orders o WHERE o.customer_id = s.customer_id AND order_time > s.session_end) AS next_order_time
FROM int_sessions s JOIN stg_events e ON e.session_id = s.session_id AND event_type = 'add_to_cart'
WHERE added_to_cart AND NOT converted
GROUP BY ALL
"""
PRODUCT_CONVERSION_SQL = """
SELECT *, order_sessions / nullif(view_sessions, 0) AS view_to_order_rate FROM (
  SELECT product_id, product_name, category,
         (SELECT count(DISTINCT session_id) FROM stg_events e WHERE e.product_id = p.product_id AND event_type = 'product_view') AS view_sessions,
         (SELECT count(DISTINCT session_id) FROM stg_events e WHERE e.product_id = p.product_id AND event_type = 'add_to_cart') AS cart_sessions,
         (SELECT count(DISTINCT session_id) FROM fct_orders WHERE order_event_id IN
            (SELECT order_event_id FROM int_order_items i WHERE i.product_id = p.product_id)) AS order_sessions
  FROM dim_products p)
"""
