"""Products bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def baskets(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """The known products of each current order, in order, without repeats; orders without any are left out."""
    current = orders.select("order_event_id")
    lines = items.select("order_event_id", "product_id").join(current, "order_event_id", "left_semi").join(products.select("product_id"), "product_id", "left_semi")
    return lines.groupBy("order_event_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))


def bought_together(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with its ``lift``: how much more often than by chance.

    Pairs are made within one order and added up before they are shuffled.
    """
    found = baskets(items, orders, products)
    single = found.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("n"))
    first = found.select(F.posexplode("products").alias("at", "product_a"), "products")
    pairs = first.select("product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")), f"product_{side}")
    everything = found.agg(F.count("*")).scalar()
    lift = F.col("orders_together") * everything / (F.col("orders_a") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.cast("double").alias("lift"))


# The same in DuckDB's dialect, over views named ``int_order_items``, ``fct_orders`` and ``dim_products``.
BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_event_id AS o, product_id AS p FROM int_order_items
           WHERE order_event_id IN (SELECT order_event_id FROM fct_orders) AND product_id IN (SELECT product_id FROM dim_products)),
s AS (SELECT p, count(*) AS n FROM b GROUP BY p)
SELECT x.p AS product_a, y.p AS product_b, count(*) AS orders_together, any_value(s.n) AS orders_a, any_value(t.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT o) FROM b) / (any_value(s.n) * any_value(t.n)) AS lift
FROM b x JOIN b y ON x.o = y.o AND x.p < y.p JOIN s ON s.p = x.p JOIN s t ON t.p = y.p
GROUP BY ALL
"""
