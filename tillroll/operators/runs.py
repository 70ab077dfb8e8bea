"""Run analytics over the run history: status, health, check statistics, fault detection.

The run log is one row per run and the check results a few dozen rows per
run, so every report first reduces check results to one row per run (or per
check) with a grouped aggregate and only then joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import seconds_between
from tillroll.functions.vocab import FAULT_DETECTORS, FAULT_TYPES
from tillroll.functions.frames import beside

OK_STATUSES = ["success", "warning"]


def detectors_of(anomaly_type: Column) -> Column:
    """The designated detector checks of a fault type, as an array."""
    pairs = []
    for t in FAULT_TYPES:
        pairs += [F.lit(t), F.array(*[F.lit(c) for c in FAULT_DETECTORS[t]])]
    return F.element_at(F.create_map(*pairs), anomaly_type)


def check_tallies(checks: DataFrame) -> DataFrame:
    """Per run: check rows, failed rows, whether an error check failed, sorted failed names."""
    failed = ~F.col("success")
    return checks.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("checks_total"),
        F.count_if(failed).alias("checks_failed"),
        F.bool_or(failed & (F.col("severity") == "error")).alias("_error_failed"),
        F.array_sort(F.collect_set(F.when(failed, F.col("check_name")))).alias("failed_checks"),
    )


def status_expr() -> Column:
    """running / failed / warning / success from a run row joined to its tallies."""
    return (
        F.when(F.col("finished_at").isNull(), "running")
        .when(F.col("error").isNotNull() | F.coalesce(F.col("_error_failed"), F.lit(False)), "failed")
        .when(F.coalesce(F.col("checks_failed"), F.lit(0)) > 0, "warning")
        .otherwise("success")
    )


def with_status(runs: DataFrame, checks: DataFrame) -> DataFrame:
    """Run rows with ``status`` and their check tallies; checks of unknown runs are ignored."""
    return runs.join(check_tallies(checks), "run_id", "left").withColumn("status", status_expr())


def run_status(runs: DataFrame, checks: DataFrame) -> DataFrame:
    """Each run's status and check tallies."""
    return with_status(runs, checks).select(
        "run_id", "status",
        F.coalesce("checks_total", F.lit(0)).cast("bigint").alias("checks_total"),
        F.coalesce("checks_failed", F.lit(0)).cast("bigint").alias("checks_failed"),
        F.coalesce("failed_checks", F.array().cast("array<string>")).alias("failed_checks"),
    )


def run_history(runs: DataFrame, checks: DataFrame, n: int = 60) -> DataFrame:
    """The ``n`` newest runs with status and duration.

    The top-k on ``run_id`` runs before the join, so only ``n`` runs meet the checks.
    """
    latest = runs.orderBy(F.desc("run_id")).limit(n)
    recent_checks = checks.join(latest.select("run_id"), "run_id", "left_semi")
    return with_status(latest, recent_checks).select(
        "run_id", "trigger", "started_at", "finished_at", "status",
        seconds_between("finished_at", "started_at").alias("duration_s"),
        "rows_inserted", "duplicates_dropped", "error",
    ).orderBy(F.desc("run_id"))


def health_summary(runs: DataFrame, checks: DataFrame, cursors: DataFrame, as_of) -> DataFrame:
    """One row of health figures; percentiles are exact and interpolated."""
    now = F.lit(as_of).cast("timestamp")
    r = with_status(runs, checks)
    ok = F.col("status").isin(OK_STATUSES)
    sched = F.col("scheduler_run_id").isNotNull()
    duration = seconds_between("finished_at", "started_at")
    day_ago = now - F.expr("INTERVAL 24 HOURS")
    stats = r.agg(
        F.max(F.when(ok, F.col("finished_at"))).alias("last_success_at"),
        F.count_if(sched & (F.col("started_at") > day_ago)).alias("runs_24h"),
        F.count_if(sched & (F.col("started_at") > day_ago) & ok).alias("ok_24h"),
        F.count_if(sched & (F.col("status") != "running")).alias("scheduled_runs"),
        F.percentile(F.when(sched, duration), F.lit(0.5)).alias("p50_duration_s"),
        F.percentile(F.when(sched, duration), F.lit(0.95)).alias("p95_duration_s"),
        F.percentile(F.when(sched, F.col("latency_p50_s")), F.lit(0.5)).alias("p50_latency_s"),
        F.percentile(F.when(sched, F.col("latency_p95_s")), F.lit(0.5)).alias("p95_latency_s"),
        F.max(F.when(F.col("warehouse_bytes").isNotNull(), F.struct("run_id", "warehouse_bytes"))).alias("_size"),
    )
    cur = cursors.agg(F.max("updated_at").alias("last_loaded_at"))
    minutes = F.greatest(F.lit(0), F.floor(seconds_between(now, F.col("last_loaded_at")) / 60)).cast("bigint")
    return beside(stats, cur).select(
        "last_success_at", "last_loaded_at", minutes.alias("minutes_since_load"),
        F.col("runs_24h").cast("bigint").alias("runs_24h"), F.col("ok_24h").cast("bigint").alias("ok_24h"),
        F.col("scheduled_runs").cast("bigint").alias("scheduled_runs"),
        "p50_duration_s", "p95_duration_s", "p50_latency_s", "p95_latency_s",
        F.col("_size.warehouse_bytes").alias("warehouse_bytes"),
    )


def check_stats(runs: DataFrame, checks: DataFrame, last_runs: int = 200) -> DataFrame:
    """Per check over the latest ``last_runs`` runs: runs, failures and the last failure's observation."""
    latest = runs.orderBy(F.desc("run_id")).limit(last_runs).select("run_id")
    c = checks.join(latest, "run_id", "left_semi")
    failed = ~F.col("success")
    agg = c.groupBy("check_name").agg(
        F.min("suite").alias("suite"),
        F.min("severity").alias("severity"),
        F.count(F.lit(1)).alias("runs"),
        F.count_if(failed).alias("failures"),
        F.max(F.when(failed, F.struct("run_id", "observed"))).alias("_last"),
    )
    return agg.select(
        "check_name", "suite", "severity",
        F.col("runs").cast("bigint").alias("runs"), F.col("failures").cast("bigint").alias("failures"),
        F.col("_last.run_id").alias("last_failed_run"), F.col("_last.observed").alias("last_observed"),
    ).orderBy(F.desc("failures"), "check_name")


def score_anomalies(faults: DataFrame, checks: DataFrame) -> DataFrame:
    """Which designated detectors of each injected fault failed in its run; null when unscored."""
    per_run = checks.groupBy("run_id").agg(
        F.collect_set(F.when(~F.col("success"), F.col("check_name"))).alias("_failed"),
    )
    j = faults.join(per_run, "run_id", "left")
    hit = F.array_sort(F.array_intersect(F.col("_failed"), detectors_of(F.col("anomaly_type"))))
    detected_by = F.when(F.col("_failed").isNotNull(), hit)
    return j.select(
        "id", "run_id", "anomaly_type",
        (F.size(detected_by) > 0).alias("detected"),
        detected_by.cast("array<string>").alias("detected_by"),
        "rows_affected", "created_at",
    )


def anomaly_log(faults: DataFrame, runs: DataFrame, checks: DataFrame) -> DataFrame:
    """Faults of known runs with the run's trigger and their detection, newest run first."""
    scored = score_anomalies(faults, checks)
    return scored.join(runs.select("run_id", "trigger"), "run_id").select(
        "id", "run_id", "anomaly_type", "rows_affected", "detected", "detected_by", "created_at", "trigger"
    ).orderBy(F.desc("run_id"), F.desc("id"))


def detection_rate(log: DataFrame) -> DataFrame:
    """Injected, scored and caught faults per type and overall (``all``)."""
    agg = log.rollup("anomaly_type").agg(
        F.count(F.lit(1)).alias("injected"),
        F.count("detected").alias("scored"),
        F.count_if(F.col("detected")).alias("caught"),
        F.grouping("anomaly_type").alias("_all"),
    )
    return agg.select(
        F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.col("anomaly_type")).alias("anomaly_type"),
        F.col("injected").cast("bigint").alias("injected"),
        F.col("scored").cast("bigint").alias("scored"),
        F.col("caught").cast("bigint").alias("caught"),
        F.try_divide(F.col("caught").cast("double"), F.nullif(F.col("scored"), F.lit(0)).cast("double")).alias("rate"),
    )


def false_positives(runs: DataFrame, checks: DataFrame, faults: DataFrame) -> DataFrame:
    """Clean scheduled runs, and those of them with a failed check outside freshness."""
    clean = (
        with_status(runs, checks)
        .filter(F.col("scheduler_run_id").isNotNull() & (F.col("status") != "running"))
        .join(faults.select("run_id"), "run_id", "left_anti")
        .select("run_id")
    )
    failing = checks.filter(~F.col("success") & (F.col("suite") != "dbt_freshness")).select("run_id")
    flagged = clean.join(failing, "run_id", "left_semi")
    return beside(
        clean.agg(F.count(F.lit(1)).alias("clean_runs")),
        flagged.agg(F.count(F.lit(1)).alias("clean_runs_with_failures")),
    ).select(
        F.col("clean_runs").cast("bigint").alias("clean_runs"),
        F.col("clean_runs_with_failures").cast("bigint").alias("clean_runs_with_failures"),
    )
