"""Exact percentiles against numpy's linear interpolation, including ties and tiny inputs."""

from __future__ import annotations

import numpy as np
import pytest

from tillroll.functions.frames import values_in_order
from tillroll.operators.stats import exact_percentiles


@pytest.mark.parametrize("values", [[5.0], [1.0, 2.0], [3.0, 3.0, 3.0, 1.0], list(np.random.default_rng(7).exponential(60, 5000))])
def test_matches_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    n, got = exact_percentiles(df, "x", [0.0, 0.5, 0.95, 1.0])
    assert n == len(values)
    want = np.percentile(np.array(values), [0, 50, 95, 100])
    assert np.allclose(got, want, rtol=0, atol=1e-9)


def test_empty(spark):
    df = spark.createDataFrame([], "x double")
    assert exact_percentiles(df, "x", [0.5]) == (0, [None])


@pytest.mark.parametrize("descending", [False, True])
def test_rows_before_each_value(spark, descending):
    values = [0.0] * 400 + [float((i * 37) % 613) for i in range(900)] + [None] * 3
    got = values_in_order(spark.createDataFrame([(v,) for v in values], "v double"), "v", descending, ranges=7).collect()
    known = [v for v in values if v is not None]
    want = {v: (known.count(v), sum((w > v) if descending else (w < v) for w in known)) for v in set(known)}
    assert {r["v"]: (r["n"], r["before"]) for r in got} == want
