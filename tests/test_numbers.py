"""Numbers keep their value on the way from payloads to marts."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators.marts import ratio_half_up
from tillroll.operators.quality import recon_revenue_gap
from tillroll.operators.staging import stg_events


@pytest.mark.parametrize(
    ("literal", "amount"),
    [
        ("12345678.90", Decimal("12345678.90")),
        ("0.0005", Decimal("0.00")),
        ("42", Decimal("42.00")),
        ('"12.50"', Decimal("12.50")),
        ('"USD 42.00"', None),
        ('"1E5"', None),
        ("1E5", None),
        ("1e-1", None),
        ("1234567890123.45", Decimal("1234567890123.45")),
        ("null", None),
    ],
)
def test_amounts_of_any_size(spark, literal, amount):
    raw = spark.createDataFrame(
        [("e1", "order_placed", None, None, None, None, f'{{"amount": {literal}}}')],
        "event_id string, event_type string, event_time timestamp, sent_at timestamp, loaded_at timestamp, batch_id string, payload string",
    )
    assert stg_events(raw).first()["amount"] == amount


@pytest.mark.parametrize(("literal", "quantity"), [("1.495", 1), ("1.5", 2), ("-1.5", -2), ("2", 2), ('"x"', None)])
def test_quantities_are_rounded_once(spark, literal, quantity):
    raw = spark.range(1).select(
        *[F.lit(None).cast(t).alias(c) for c, t in (("event_id", "string"), ("event_type", "string"), ("event_time", "timestamp"), ("sent_at", "timestamp"), ("loaded_at", "timestamp"), ("batch_id", "string"))],
        F.lit(f'{{"quantity": {literal}}}').alias("payload"),
    )
    assert stg_events(raw).first()["quantity"] == quantity


@pytest.mark.parametrize(("part", "whole", "rate"), [(50, 101, 0.495), (1, 113, 0.0088), (1, 3, 0.3333), (0, 5, 0.0), (1, 0, None)])
def test_rates_are_rounded_once(spark, part, whole, rate):
    assert spark.range(1).select(ratio_half_up(F.lit(part), F.lit(whole), 4)).first()[0] == rate


def test_numbers_as_texts_keep_their_spelling(spark):
    payload = '{"order_id": 12.50, "currency": 1E5, "page": "say \\"order_id\\": 7.0", "reason": 3, "device": "1.50"}'
    columns = "event_id string, event_type string, event_time timestamp, sent_at timestamp, loaded_at timestamp, batch_id string, payload string"
    row = stg_events(spark.createDataFrame([("e1", "order_placed", None, None, None, None, payload)], columns)).first()
    assert [row[c] for c in ("order_id", "currency", "page", "reason", "device")] == ["12.50", "1E5", 'say "order_id": 7.0', "3", "1.50"]


def test_the_revenue_gap_is_rounded_once(spark):
    raw = spark.sql("""select 'e1' event_id, 'order_placed' event_type, 'b' batch_id, '{"amount": 20100.00}' payload""")
    orders = spark.sql("select 'e1' order_event_id, cast(20099.99 as decimal(18,2)) amount")
    assert recon_revenue_gap(raw, orders, "b").first()["gap_pct"] == 0.0
