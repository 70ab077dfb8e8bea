"""Business marts: daily revenue, funnel, cohorts, products, refunds, basket pricing.

Every mart aggregates to its grain before joining, so joins run between
per-key summaries rather than event-level rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import local_day, week_start
from tillroll.functions.frames import values_in_order
from tillroll.functions.vocab import MONEY

def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def _money(c: Column) -> Column:
    return F.coalesce(c, zero_money()).cast(MONEY)


def ratio_half_up(num: Column, den: Column, scale: int) -> Column:
    """Ratio of two counts rounded half up to ``scale`` decimals, null when ``den`` is 0.

    Counts are taken as whole decimals, which leaves their quotient 18 digits after the point.
    """
    exact = F.try_divide(num.cast("decimal(19,0)"), F.nullif(den, F.lit(0)).cast("decimal(19,0)"))
    return F.round(exact, scale).cast("double")


def daily_revenue(orders: DataFrame, refunds: DataFrame, customers: DataFrame, tz: str) -> DataFrame:
    """Orders, gross, refunds, net, average order value, customers and first orders per local day.

    ``first_orders`` counts orders at their customer's earliest order time
    (ties all count; customers missing from ``customers`` have none).  It is
    computed as two map-side-combined aggregates, per (customer, time) and then
    per customer, so a customer with a huge share of orders never lands in
    one task.
    """
    o = orders.select("customer_id", "order_time", "amount", local_day("order_time", tz).alias("day"))
    per_day = o.groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").alias("gross_revenue"),
        F.countDistinct("customer_id").alias("customers"),
    )
    known = customers.select("customer_id").distinct()
    firsts = (
        o.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_time", "day")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("customer_id")
        .agg(F.min(F.struct("order_time", "day", "n")).alias("_first"))
        .join(known, "customer_id", "left_semi")
        .groupBy(F.col("_first.day").alias("day"))
        .agg(F.sum("_first.n").alias("first_orders"))
    )
    r = refunds.groupBy(local_day("refund_time", tz).alias("day")).agg(
        F.count(F.lit(1)).alias("refunds"), F.sum("refund_amount").alias("refunded_amount")
    )
    gross = _money(F.col("gross_revenue"))
    refunded = _money(F.col("refunded_amount"))
    return (
        per_day.join(r, "day", "full_outer")
        .join(firsts, "day", "left")
        .select(
            "day",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            gross.alias("gross_revenue"),
            F.coalesce("refunds", F.lit(0)).cast("bigint").alias("refunds"),
            refunded.alias("refunded_amount"),
            (gross - refunded).cast(MONEY).alias("net_revenue"),
            F.round(F.try_divide(gross, F.nullif(F.col("orders"), F.lit(0))), 2).cast(MONEY).alias("avg_order_value"),
            F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
            F.coalesce("first_orders", F.lit(0)).cast("bigint").alias("first_orders"),
        )
    )


def conversion_funnel(sess: DataFrame, tz: str) -> DataFrame:
    """Sessions reaching each stage per local start day and device (a null device is a group)."""
    return sess.groupBy(local_day("session_start", tz).alias("day"), "device").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("viewed_product").alias("product_view_sessions"),
        F.count_if("added_to_cart").alias("cart_sessions"),
        F.count_if("started_checkout").alias("checkout_sessions"),
        F.count_if("converted").alias("order_sessions"),
    )


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Retention by cohort of first active week.

    The cohort of a customer is the minimum over its activity rows, found by a
    grouped aggregate and joined back on the customer key.  The activity
    table is already one row per (customer, week), so every count is a plain
    count.
    """
    cohorts = activity.groupBy("customer_id").agg(F.min("activity_week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    cells = (
        activity.join(cohorts, "customer_id")
        .withColumn("week_number", (F.datediff("activity_week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_number")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.count_if(F.col("converting_sessions") > 0).alias("purchasing_customers"),
        )
    )
    return cells.join(sizes, "cohort_week").select(
        "cohort_week", "week_number",
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.col("active_customers").cast("bigint").alias("active_customers"),
        F.col("purchasing_customers").cast("bigint").alias("purchasing_customers"),
        ratio_half_up(F.col("active_customers"), F.col("cohort_size"), 4).alias("retention_rate"),
    )


def top_products(items: DataFrame, orders: DataFrame, products: DataFrame, as_of: datetime | str) -> DataFrame:
    """Units, revenue, distinct orders and trailing-7-day figures for every product, with revenue rank.

    Lines count only when their order id is a published order.  A product's rank comes from
    the number of products with more revenue.
    """
    cutoff = F.lit(as_of).cast("timestamp") - F.expr("INTERVAL 7 DAYS")
    lines = items.join(orders.select("order_id"), "order_id", "left_semi")
    recent = F.col("order_time") >= cutoff
    per_product = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum("line_total").alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
        F.sum(F.when(recent, F.col("quantity"))).alias("units_7d"),
        F.sum(F.when(recent, F.col("line_total"))).alias("revenue_7d"),
    )
    revenue = _money(F.col("revenue"))
    out = products.join(per_product, "product_id", "left").select(
        "product_id", "product_name", "category", "price",
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        revenue.alias("revenue"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("units_7d", F.lit(0)).cast("bigint").alias("units_7d"),
        _money(F.col("revenue_7d")).alias("revenue_7d"),
    )
    ranks = values_in_order(out, "revenue", descending=True).select("revenue", (F.col("before") + 1).cast("int").alias("revenue_rank"))
    return out.join(ranks, "revenue").select(*out.columns, "revenue_rank")


def order_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """Each order id with the categories of its known products, and once with 'All'."""
    known = products.select("product_id", "category")
    categories = items.select("order_id", "product_id").join(known, "product_id").select("order_id", "category").distinct()
    return categories.unionByName(categories.select("order_id").distinct().withColumn("category", F.lit("All")))


def refund_lag(orders: DataFrame, refunds: DataFrame, items: DataFrame, products: DataFrame, tz: str) -> DataFrame:
    """How many local days after its order a refund comes: one row per category and number of days."""
    lag = F.datediff(local_day("refund_time", tz), local_day("order_time", tz)).alias("days")
    matched = refunds.join(orders.select("order_id", "order_time"), "order_id").select("order_id", lag, "refund_amount")
    counts = matched.join(order_categories(items, products), "order_id").groupBy("category", "days").agg(
        F.count("*").alias("refunds"), _money(F.sum("refund_amount")).alias("refunded_amount")
    )
    category = Window.partitionBy("category")
    total, so_far = F.sum("refunds").over(category), F.sum("refunds").over(category.orderBy("days"))
    return counts.select("*", (F.col("refunds") / total).alias("share"), (so_far / total).alias("cumulative_share"))


def cohort_revenue(activity: DataFrame, orders: DataFrame, refunds: DataFrame, tz: str) -> DataFrame:
    """Orders and money per cohort of first active week and week number; refunds count in their own week."""
    cohorts = activity.groupBy("customer_id").agg(F.min("activity_week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    owner = orders.where("customer_id is not null").select("order_id", "customer_id")
    placed = orders.select("customer_id", week_start(local_day("order_time", tz)).alias("week"), F.col("amount").alias("gross"), F.lit(1).alias("placed"))
    returned = refunds.join(owner, "order_id").select("customer_id", week_start(local_day("refund_time", tz)).alias("week"), F.col("refund_amount").alias("refunded"))
    weekly = placed.unionByName(returned, allowMissingColumns=True).groupBy("customer_id", "week").agg(
        F.count("placed").alias("orders"), F.sum("gross").alias("gross"), F.sum("refunded").alias("refunded")
    )
    number = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number")
    cells = weekly.join(cohorts, "customer_id").groupBy("cohort_week", number).agg(
        F.sum("orders").alias("orders"), _money(F.sum("gross")).alias("gross_revenue"), _money(F.sum("refunded")).alias("refunded_amount")
    )
    return cells.join(sizes, "cohort_week").select(
        "cohort_week", "week_number", "cohort_size", "orders", "gross_revenue", "refunded_amount",
        (F.col("gross_revenue") - F.col("refunded_amount")).cast(MONEY).alias("net_revenue"),
    )


# The same in DuckDB's dialect, over views named like the models.
REFUND_LAG_SQL = """
WITH c AS (SELECT DISTINCT order_id, category FROM int_order_items JOIN dim_products USING (product_id)),
r AS (SELECT c.category, refund_amount, date_diff('day', CAST(timezone('America/New_York', order_time) AS DATE),
             CAST(timezone('America/New_York', refund_time) AS DATE)) AS days
      FROM fct_refunds JOIN fct_orders USING (order_id)
      JOIN (FROM c UNION ALL SELECT DISTINCT order_id, 'All' FROM c) c USING (order_id))
SELECT category, days, count(*) AS refunds, coalesce(sum(refund_amount), 0) AS refunded_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS share,
       sum(count(*)) OVER (PARTITION BY category ORDER BY days) / sum(count(*)) OVER (PARTITION BY category) AS cumulative_share
FROM r GROUP BY category, days
"""
COHORT_REVENUE_SQL = """
WITH week AS (SELECT customer_id, date_trunc('week', timezone('America/New_York', session_start)) AS w FROM int_sessions WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, min(w) AS cohort FROM week GROUP BY 1),
m AS (SELECT customer_id, order_time AS t, amount AS gross, NULL AS refunded, 1 AS placed FROM fct_orders
      UNION ALL SELECT customer_id, refund_time, NULL, refund_amount, NULL FROM fct_refunds JOIN fct_orders USING (order_id))
SELECT CAST(cohort AS DATE) AS cohort_week, CAST(date_diff('day', cohort, date_trunc('week', timezone('America/New_York', t))) / 7 AS INT) AS week_number,
       (SELECT count(*) FROM c d WHERE d.cohort = c.cohort) AS cohort_size, count(placed) AS orders, coalesce(sum(gross), 0) AS gross_revenue,
       coalesce(sum(refunded), 0) AS refunded_amount, coalesce(sum(gross), 0) - coalesce(sum(refunded), 0) AS net_revenue
FROM m JOIN c USING (customer_id) GROUP BY cohort, week_number
"""


def refund_rate(orders: DataFrame, refunds: DataFrame, items: DataFrame, products: DataFrame, tz: str) -> DataFrame:
    """Share of orders refunded and amount refunded per local order week and category, plus 'All'.

    An order counts once in each of its categories and once in 'All'; its whole
    refund is charged to each.  Orders with no known product appear nowhere.
    """
    refunded = (
        refunds.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("refund_amount").alias("refunded_amount"))
    )
    tagged = order_categories(items, products)
    base = (
        orders.select("order_id", week_start(local_day("order_time", tz)).alias("order_week"))
        .join(tagged, "order_id")
        .join(refunded, "order_id", "left")
    )
    agg = base.groupBy("order_week", "category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("refunded_amount").isNotNull()).alias("refunded_orders"),
        F.sum("refunded_amount").alias("refunded_amount"),
    )
    return agg.select(
        "order_week", "category",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("refunded_orders").cast("bigint").alias("refunded_orders"),
        ratio_half_up(F.col("refunded_orders"), F.col("orders"), 4).alias("refund_rate"),
        _money(F.col("refunded_amount")).alias("refunded_amount"),
    )


# Orders whose undiscounted subtotal is below this pay the flat shipping fee.
FREE_SHIPPING_FROM = 50
SHIPPING_FEE = "5.99"


def basket_totals(items: DataFrame, promotions: DataFrame, tz: str) -> DataFrame:
    """Price each order event from its lines and the promotion calendar.

    The discount is that of the lowest-numbered promotion covering the local day
    of the order.  The calendar is a fixed, small table, so it is broadcast for
    the interval join; the join output is one row per (order, covering promo)
    and is reduced with a grouped ``min``.
    """
    per_order = items.groupBy("order_event_id", "order_id", "order_time").agg(
        F.sum("line_total").alias("subtotal")
    ).withColumn("_day", local_day("order_time", tz))
    promos = F.broadcast(promotions.select("promo_id", F.col("name").alias("promo"), "first_day", "last_day", "discount"))
    cond = (F.col("_day") >= F.col("first_day")) & (F.col("_day") <= F.col("last_day"))
    matched = per_order.join(promos, cond, "left")
    chosen = matched.groupBy("order_event_id", "order_id", "subtotal").agg(
        F.min(F.struct("promo_id", "promo", "discount")).alias("_p")
    )
    subtotal = _money(F.col("subtotal"))
    discount = F.coalesce(F.col("_p.discount"), F.lit(0.0))
    shipping = F.when(subtotal < FREE_SHIPPING_FROM, F.lit(SHIPPING_FEE).cast(MONEY)).otherwise(zero_money())
    total = subtotal.cast("decimal(28,10)") * (F.lit(1).cast("decimal(28,10)") - discount.cast("decimal(28,10)")) + shipping
    return chosen.select(
        "order_event_id", "order_id",
        subtotal.alias("subtotal"),
        discount.cast("double").alias("discount"),
        F.col("_p.promo").alias("promo"),
        shipping.cast(MONEY).alias("shipping"),
        F.round(total, 2).cast(MONEY).alias("total"),
    )


# Reference SQL (DuckDB dialect) of the daily revenue mart over the order and refund
# fact statements and the landed customer feed; tests compare it with the mart.
def daily_revenue_sql(orders_sql: str, refunds_sql: str, tz: str = "America/New_York") -> str:
    return f"""
WITH o AS ({orders_sql}), r AS ({refunds_sql}),
od AS (SELECT *, CAST(timezone('{tz}', order_time) AS DATE) AS day FROM o),
per_day AS (SELECT day, count(*) AS orders, sum(amount) AS gross, count(DISTINCT customer_id) AS customers
            FROM od GROUP BY day),
earliest AS (SELECT customer_id, min(order_time) AS t FROM od WHERE customer_id IS NOT NULL GROUP BY 1),
firsts AS (SELECT od.day, count(*) AS first_orders
           FROM od JOIN earliest e ON od.customer_id = e.customer_id AND od.order_time = e.t
           WHERE od.customer_id IN (SELECT customer_id FROM shoppers)
           GROUP BY od.day),
rd AS (SELECT CAST(timezone('{tz}', refund_time) AS DATE) AS day, count(*) AS refunds,
              sum(refund_amount) AS refunded
       FROM r GROUP BY 1)
SELECT coalesce(p.day, rd.day) AS day,
       coalesce(p.orders, 0) AS orders,
       coalesce(p.gross, 0) AS gross_revenue,
       coalesce(rd.refunds, 0) AS refunds,
       coalesce(rd.refunded, 0) AS refunded_amount,
       coalesce(p.gross, 0) - coalesce(rd.refunded, 0) AS net_revenue,
       round(CAST(p.gross AS DOUBLE) / nullif(p.orders, 0), 2) AS avg_order_value,
       coalesce(p.customers, 0) AS customers,
       coalesce(f.first_orders, 0) AS first_orders
FROM per_day p
FULL OUTER JOIN rd ON p.day = rd.day
LEFT JOIN firsts f ON f.day = coalesce(p.day, rd.day)
"""
