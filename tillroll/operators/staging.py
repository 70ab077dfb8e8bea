"""Typed staging of the raw event table and its order lines.

The raw table keeps four typed envelope columns and a JSON ``payload``.  The
payload is parsed once per row into a struct holding each field's JSON text,
and numbers go through ``safe_numeric`` so that drifted values (``"USD 42.00"``)
become null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import round_half_up_int, safe_numeric
from tillroll.functions.vocab import MONEY

# Payload fields read as text, in the staged column order.
TEXT_FIELDS = ["session_id", "customer_id", "device", "channel", "page", "product_id"]

STG_COLUMNS = [
    "event_id", "event_type", "event_time", "sent_at", "loaded_at", "batch_id",
    "session_id", "customer_id", "device", "channel", "page", "product_id",
    "quantity", "unit_price", "order_id", "amount", "currency", "items",
    "refund_amount", "reason", "schema_version",
]

LINE_SCHEMA = "array<struct<product_id string, quantity string, unit_price string>>"


def payload_text(payload_variant, field: str):
    """A payload field as text: a JSON string's characters or a number's literal."""
    return F.try_variant_get(payload_variant, f"$.{field}", "string")


def json_array_text(text):
    """The text itself when it parses as a JSON array, else null."""
    parsed = F.try_parse_json(text)
    return F.when(F.try_variant_get(parsed, "$", "array<variant>").isNotNull(), text)


# Every payload field the staged view reads, each as its JSON text.
PAYLOAD_FIELDS = [
    *TEXT_FIELDS, "quantity", "unit_price", "order_id", "amount", "currency", "items",
    "refund_amount", "reason", "schema_version",
]
PAYLOAD_TEXT_SCHEMA = "struct<" + ", ".join(f"`{c}`: string" for c in PAYLOAD_FIELDS) + ">"


def stg_events(raw: DataFrame) -> DataFrame:
    """Typed view of the raw events: envelope plus payload fields; bad numbers become null.

    The payload is parsed once into a struct of texts (a JSON string's characters,
    an object's JSON); a malformed payload gives nulls.  Numbers that this may spell
    otherwise than the payload does are read from the payload itself.  Unknown
    payload keys are ignored; no text is trimmed or case-folded.
    """
    parsed = raw.select(
        "event_id", "event_type", "event_time", "sent_at", "loaded_at", "batch_id",
        F.from_json("payload", PAYLOAD_TEXT_SCHEMA).alias("_p"), "payload",
    )

    def txt(name):
        return F.col(f"_p.{name}")

    def literal(name):
        """A number as the payload writes it, which the struct may spell otherwise; else the field's text."""
        return F.coalesce(F.nullif(F.regexp_extract("payload", rf'(?<!\\)"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1), F.lit("")), txt(name))

    def text(name):
        return F.when(txt(name).rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$"), literal(name)).otherwise(txt(name))

    def number(name):
        return F.when(txt(name).contains("E") | F.col("payload").rlike("[0-9][eE][+-]?[0-9]"), literal(name)).otherwise(txt(name))

    return parsed.select(
        "event_id", "event_type", "event_time", "sent_at", "loaded_at", "batch_id",
        *[text(c).alias(c) for c in TEXT_FIELDS],
        round_half_up_int(safe_numeric(number("quantity"), "decimal(38,18)")).alias("quantity"),
        safe_numeric(number("unit_price")).alias("unit_price"),
        text("order_id").alias("order_id"),
        safe_numeric(number("amount")).alias("amount"),
        text("currency").alias("currency"),
        json_array_text(txt("items")).alias("items"),
        safe_numeric(number("refund_amount")).alias("refund_amount"),
        text("reason").alias("reason"),
        round_half_up_int(txt("schema_version").try_cast("decimal(38,6)")).alias("schema_version"),
    )


def order_lines(items):
    """Parse an ``items`` JSON text into an array of (product_id, quantity, unit_price) texts."""
    return F.try_variant_get(F.try_parse_json(items), "$", LINE_SCHEMA)


def order_items(stg: DataFrame) -> DataFrame:
    """One row per element of each order event's ``items`` array.

    ``quantity`` is rounded half away from zero; ``line_total`` uses the
    unrounded quantity.  Non-numeric line values become null.  Null, invalid
    and empty arrays give no row (``explode``, not ``explode_outer``).
    """
    orders = stg.filter((F.col("event_type") == "order_placed") & F.col("items").isNotNull())
    lines = orders.select(
        F.col("event_id").alias("order_event_id"),
        "order_id",
        F.col("event_time").alias("order_time"),
        "customer_id",
        F.explode(order_lines("items")).alias("line"),
    )
    qty = F.col("line.quantity").try_cast("decimal(20,6)")
    price = F.col("line.unit_price").try_cast("decimal(20,6)")
    return lines.select(
        "order_event_id", "order_id", "order_time", "customer_id",
        F.col("line.product_id").alias("product_id"),
        round_half_up_int(qty).alias("quantity"),
        price.cast(MONEY).alias("unit_price"),
        (qty * price).cast(MONEY).alias("line_total"),
    )
