"""Marts against their reference SQL on the small folder and on the odd rows."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck, rows_of, sql_rows
from tillroll.operators import marts, models
from tillroll.plans.store import Store


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_daily_revenue(spark, tables):
    got = Store(spark, tables).daily_revenue
    sql = marts.daily_revenue_sql(models.FCT_ORDERS_SQL, models.FCT_REFUNDS_SQL)
    exact = [c for c in got.columns if c != "avg_order_value"]
    assert_same(rows_of(got, exact), sql_rows(duck(tables), sql, exact))
    # The average is rounded half up from exact decimals here and from a double there,
    # so the two may differ by one cent at a half.
    avg_got = rows_of(got, ["day", "avg_order_value"])
    avg_want = sql_rows(duck(tables), sql, ["day", "avg_order_value"])
    for (d1, a), (d2, b) in zip(avg_got, avg_want):
        assert d1 == d2
        assert (a is None and b is None) or abs(float(a) - float(b)) <= 0.0100001
