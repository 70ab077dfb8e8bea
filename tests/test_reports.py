"""Dashboard reports and run analytics against plain pandas over the same tables."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tillroll.functions.vocab import FAULT_DETECTORS
from tillroll.plans import reports
from tillroll.plans.store import Store

STAGES = ["sessions", "product_view_sessions", "cart_sessions", "checkout_sessions", "order_sessions"]
TODAY = date(2026, 4, 4)


@pytest.fixture(scope="module", params=["small", "odd"])
def marts(spark, request):
    """A test folder and its marts as pandas frames."""
    tables = request.getfixturevalue(request.param)
    s = Store(spark, tables)
    return tables, {n: getattr(s, n).toPandas() for n in ("daily_revenue", "funnel", "cohorts", "top_products", "refund_rate")}


def values(df: pd.DataFrame) -> list[tuple]:
    """Rows with money as floats and every missing value as None."""
    return [tuple(None if v is None or (np.isscalar(v) and pd.isna(v)) else float(v) if type(v).__name__ == "Decimal" else v for v in r)
            for r in df.itertuples(index=False)]


def assert_rows(got: list[tuple], want: list[tuple]) -> None:
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert all(x == pytest.approx(y) if isinstance(y, float) else x == y for x, y in zip(a, b, strict=True)), (a, b)


def test_daily_reports(spark, marts):
    tables, m = marts
    columns = ["day", "orders", "gross_revenue", "net_revenue", "refunded_amount", "avg_order_value", "first_orders"]
    daily = m["daily_revenue"].query("day <= @TODAY").sort_values("day")[columns]
    assert_rows(values(reports.revenue_series(spark, tables).toPandas()), values(daily))

    funnel = m["funnel"].query("day <= @TODAY").groupby("day")[["sessions", "order_sessions"]].sum().reset_index()
    funnel["conversion"] = funnel["order_sessions"] / funnel["sessions"].clip(lower=1)
    assert_rows(values(reports.daily_conversion(spark, tables).toPandas()), values(funnel))

    halves = {}
    for name, rows in (("daily", daily), ("funnel", funnel)):
        halves[name] = [p.drop(columns="day").astype(float).sum() for p in (rows.tail(7), rows.tail(14).head(max(0, len(rows.tail(14)) - 7)))]
    want = []
    for metric in ("gross_revenue", "orders", "avg_order_value", "conversion", "refunded_amount"):
        now, before = [
            d["gross_revenue"] / max(1, d["orders"]) if metric == "avg_order_value" else f["order_sessions"] / max(1, f["sessions"]) if metric == "conversion" else d[metric]
            for d, f in zip(halves["daily"], halves["funnel"])
        ]
        delta = (now - before) / before if before else None
        want.append((metric, now, before, delta, None if not delta else (delta < 0) == (metric == "refunded_amount")))
    assert_rows(sorted(values(reports.kpi_period_over_period(spark, tables).toPandas())), sorted(want))


def test_funnel_reports(spark, marts):
    tables, m = marts
    recent = m["funnel"][(m["funnel"]["day"] > TODAY - timedelta(days=30)) & (m["funnel"]["day"] <= TODAY)]
    by_device = recent.groupby("device", dropna=False)[STAGES].sum().reset_index()
    by_device["conversion"] = by_device["order_sessions"] / by_device["sessions"].clip(lower=1)
    got = reports.funnel_by_device(spark, tables).toPandas()
    assert got["sessions"].is_monotonic_decreasing
    assert_rows(sorted(values(got), key=str), sorted(values(by_device), key=str))
    totals = [int(by_device[s].sum()) for s in STAGES]
    steps = [(i + 1, s, totals[i], totals[i] / max(1, totals[i - 1]) if i else None) for i, s in enumerate(STAGES)]
    assert_rows(values(reports.funnel_steps(spark, tables).toPandas()), steps)


def test_cohort_product_and_refund_reports(spark, marts):
    tables, m = marts
    cells = m["cohorts"].query("week_number >= 0").sort_values(["cohort_week", "week_number"])
    assert_rows(values(reports.cohort_cells(spark, tables).toPandas()), values(cells))
    rates = {(r.cohort_week, r.week_number): r.retention_rate for r in cells.itertuples()}
    for r in reports.cohort_matrix(spark, tables).collect():
        assert r["rates"] == [rates.get((r["cohort_week"], w)) for w in range(cells["week_number"].max() + 1)]

    best = m["top_products"].sort_values(["revenue_rank", "product_id"]).head(15)
    assert_rows(values(reports.product_leaderboard(spark, tables).toPandas()), values(best))
    assert m["top_products"]["revenue_rank"].tolist() == m["top_products"]["revenue"].astype(float).rank(method="min", ascending=False).tolist()

    per = m["refund_rate"].astype({"refunded_amount": float}).groupby("category")[["orders", "refunded_orders", "refunded_amount"]].sum().reset_index()
    per.insert(3, "refund_rate", per["refunded_orders"] / per["orders"])
    got = values(reports.refunds_by_category(spark, tables).toPandas())
    assert got[0][0] == "All" and [r[3] for r in got[1:]] == sorted([r[3] for r in got[1:]], reverse=True)
    assert_rows(sorted(got), sorted(values(per)))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_run_analytics(spark, which, request):
    tables = request.getfixturevalue(which)
    runs, checks, faults, cursors = (pd.read_parquet(f"{tables}/{t}.parquet") for t in ("run_log", "check_results", "fault_log", "cursors"))
    failed = checks[~checks["success"]]
    status = {}
    for r in runs.itertuples():
        own = failed[failed["run_id"] == r.run_id]
        status[r.run_id] = ("running" if pd.isna(r.finished_at) else "failed" if r.error is not None or (own["severity"] == "error").any()
                            else "warning" if len(own) else "success")
    got = {r["run_id"]: r for r in reports.run_status(spark, tables).collect()}
    assert {i: r["status"] for i, r in got.items()} == status
    for i, r in got.items():
        assert r["checks_total"] == (checks["run_id"] == i).sum() and r["failed_checks"] == sorted(set(failed.loc[failed["run_id"] == i, "check_name"]))

    history = reports.run_history(spark, tables).toPandas()
    newest = runs.sort_values("run_id", ascending=False).head(60)
    assert history["run_id"].tolist() == newest["run_id"].tolist() and history["status"].tolist() == [status[i] for i in newest["run_id"]]
    seconds = (newest["finished_at"] - newest["started_at"]).dt.total_seconds()
    np.testing.assert_allclose(history["duration_s"].astype(float), seconds)

    scored = {}
    for f in faults.itertuples():
        names = set(failed.loc[failed["run_id"] == f.run_id, "check_name"])
        scored[f.id] = sorted(names & set(FAULT_DETECTORS[f.anomaly_type])) if (checks["run_id"] == f.run_id).any() else None
    assert {r["id"]: r["detected_by"] for r in reports.score_anomalies(spark, tables).collect()} == scored
    known = faults[faults["run_id"].isin(runs["run_id"])]
    log = reports.anomaly_log(spark, tables).toPandas()
    assert sorted(log["run_id"]) == sorted(known["run_id"]) and log["run_id"].is_monotonic_decreasing
    for r in reports.detection_rate(spark, tables).collect():
        own = [scored[f.id] for f in known.itertuples() if r["anomaly_type"] in ("all", f.anomaly_type)]
        caught, judged = sum(bool(d) for d in own), sum(d is not None for d in own)
        assert (r["injected"], r["scored"], r["caught"], r["rate"]) == (len(own), judged, caught, caught / judged if judged else None)

    scheduled = runs[runs["scheduler_run_id"].notna()]
    clean = {i for i in scheduled["run_id"] if status[i] != "running"} - set(faults["run_id"])
    flagged = clean & set(failed.loc[failed["suite"] != "dbt_freshness", "run_id"])
    assert tuple(reports.false_positives(spark, tables).first()) == (len(clean), len(flagged))

    latest = checks[checks["run_id"].isin(runs.nlargest(200, "run_id")["run_id"])]
    stats = {r["check_name"]: (r["runs"], r["failures"], r["last_failed_run"]) for r in reports.check_stats(spark, tables).collect()}
    assert stats == {name: (len(c), int((~c["success"]).sum()), None if c["success"].all() else c.loc[~c["success"], "run_id"].max())
                     for name, c in latest.groupby("check_name")}

    health = reports.health_summary(spark, tables).first()
    as_of = pd.Timestamp("2026-04-05", tz="UTC")
    ok = runs["run_id"].map(status).isin(["success", "warning"])
    day = scheduled["started_at"] > as_of - pd.Timedelta(hours=24)
    assert pd.Timestamp(health["last_success_at"], tz="UTC") == runs.loc[ok, "finished_at"].max()
    assert health["minutes_since_load"] == max(0, int((as_of - cursors["updated_at"].max()).total_seconds() // 60))
    assert (health["runs_24h"], health["ok_24h"]) == (day.sum(), (day & ok[scheduled.index]).sum())
    lasted = (scheduled["finished_at"] - scheduled["started_at"]).dt.total_seconds().dropna()
    assert [health["p50_duration_s"], health["p95_duration_s"]] == pytest.approx(np.percentile(lasted, [50, 95]).tolist())
    assert health["warehouse_bytes"] == runs.dropna(subset="warehouse_bytes").nlargest(1, "run_id")["warehouse_bytes"].iloc[0]
