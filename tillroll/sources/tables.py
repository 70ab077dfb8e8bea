"""Readers for the landed feeds and warehouse tables, one Parquet dataset each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of a store folder: landed feeds, the raw table, run history.
STORE_TABLES = [
    "deliveries",
    "raw_events",
    "shoppers",
    "catalog",
    "promotions",
    "run_log",
    "check_results",
    "fault_log",
    "cursors",
]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a store folder, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
