"""Incremental maintenance: high-water deltas, keyed merges, retention and cascades.

A keyed merge is "target rows whose key is not in the delta, plus the delta":
an anti join on the key (null-safe, so a null key is one key) and a union by
name.  Columns are unioned additively, so a delta with a new model column
widens the table and old rows read null there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators import models

EPOCH = "1970-01-01 00:00:00"

# Retention periods: raw events, facts and sessions, runs.
EVENT_DAYS = 30
FACT_DAYS = 180
RUN_DAYS = 90
MANIFEST_DAYS = 30


def high_water(target: DataFrame, column: str = "_source_loaded_at") -> Column:
    """The target's largest load stamp, or the epoch when it is empty, as a scalar subquery."""
    return target.select(F.coalesce(F.max(column), F.lit(EPOCH).cast("timestamp"))).scalar()


def changed_since(stg: DataFrame, mark) -> DataFrame:
    """Staged events loaded strictly after ``mark`` (a timestamp or a scalar column)."""
    mark = mark if isinstance(mark, Column) else F.lit(mark).cast("timestamp")
    return stg.filter(F.col("loaded_at") > mark)


def merge_by_key(target: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Delta rows replace target rows with the same key; other target rows stay; none deleted."""
    keys = delta.select(F.col(key).alias("_k")).distinct()
    kept = target.join(keys, target[key].eqNullSafe(keys["_k"]), "left_anti")
    return kept.unionByName(delta, allowMissingColumns=True)


def incremental_orders(stg: DataFrame, target: DataFrame, as_of) -> DataFrame:
    """Merge order facts built from events loaded after the target's high-water mark."""
    delta = models.fct_orders(changed_since(stg, high_water(target)), as_of)
    return merge_by_key(target, delta, "order_id").select(*delta.columns)


def incremental_sessions(stg: DataFrame, target: DataFrame) -> DataFrame:
    """Recompute every session touched by newly loaded events from all its events, and merge.

    The touched ids are a small set relative to all events; a semi join pulls every
    event of those sessions so a session spanning batches is rebuilt whole.
    """
    touched = changed_since(stg, high_water(target)).filter(F.col("session_id").isNotNull()).select("session_id").distinct()
    rebuilt = models.sessions(stg.join(touched, "session_id", "left_semi"))
    return merge_by_key(target, rebuilt, "session_id").select(*target.columns, *[c for c in rebuilt.columns if c not in target.columns])


def retention_cutoff(as_of, days: int) -> Column:
    return F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {days} DAYS")


def expired(df: DataFrame, time_column: str, cutoff: Column) -> Column:
    """Rows strictly before the cutoff; a null time is never expired."""
    return F.coalesce(F.col(time_column) < cutoff, F.lit(False))


def retain(df: DataFrame, time_column: str, as_of, days: int) -> DataFrame:
    """The rows that survive retention."""
    return df.filter(~expired(df, time_column, retention_cutoff(as_of, days)))


def kept_runs(runs: DataFrame, as_of, run_days: int = RUN_DAYS) -> DataFrame:
    """Runs inside the run retention (``started_at >= as_of - run_days``)."""
    return runs.filter(F.col("started_at") >= retention_cutoff(as_of, run_days)).select("run_id")


def cascade(children: DataFrame, runs_kept: DataFrame) -> DataFrame:
    """Child rows (check results, fault records) whose run still exists."""
    return children.join(runs_kept, "run_id", "left_semi").select(*children.columns)


def manifest_retention(manifest: DataFrame, as_of, days: int = MANIFEST_DAYS) -> DataFrame:
    """Manifest rows whose window ended inside the retention."""
    return retain(manifest, "window_end", as_of, days)
