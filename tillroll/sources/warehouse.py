"""A warehouse of Parquet tables with append and replace.

Parquet cannot be rewritten in place while it is being read, so every write
goes to a new generation folder and the table then points at it.  A table
may start from an existing dataset (``attach``) without copying it; appends
add generations beside it.  Different tables may be written from several
driver threads at once.  Every write is a committed Spark job, so a
re-run after a lost executor or a failed step starts from committed data.

``commit`` stores which folders make up each table, as a new numbered file that
appears in one step.  ``open`` starts from the last such file, so another
process sees all tables as of one commit and never a half-finished change.
Folders that no longer belong to a table stay readable for whoever opened it before.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.session import run_dir
from tillroll.sources.files import Folder

_DAY = re.compile(r"/day=(\d{4}-\d{2}-\d{2})$")


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    tables: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, object] = field(default_factory=dict)
    #: Small values committed together with the tables, such as a stream's last micro-batch.
    marks: dict[str, int] = field(default_factory=dict)
    version: int = 0
    _seq: int = 0
    _lock: threading.Lock = field(default_factory=threading.Lock, repr=False)

    @classmethod
    def create(cls, spark: SparkSession, purpose: str = "warehouse") -> "Warehouse":
        return cls(spark, run_dir(spark, purpose))

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """The warehouse under ``root`` as last committed, or an empty one."""
        versions = [n for n in Folder(spark, root).names("catalog") if n.endswith(".json") and not n.startswith(".")]
        if not versions:
            return cls(spark, root)
        stored = json.loads(Folder(spark, f"{root}/catalog").read(versions[-1]))
        schemas = {name: StructType.fromJson(s) for name, s in stored["schemas"].items()}
        return cls(spark, root, stored["tables"], schemas, stored["marks"], int(versions[-1].split(".")[0]), stored["seq"])

    def commit(self) -> None:
        """Let others see all changes since the last commit; fails if another process committed meanwhile."""
        stored = {
            "tables": self.tables, "marks": self.marks, "seq": self._seq,
            "schemas": {name: s.jsonValue() for name, s in self.schemas.items()},
        }
        Folder(self.spark, f"{self.root}/catalog").create(f"{self.version + 1:010d}.json", json.dumps(stored))
        self.version += 1

    def attach(self, name: str, path: str) -> None:
        """Start table ``name`` from an existing dataset, read in place."""
        self.tables[name] = [path]
        self.schemas[name] = self.spark.read.parquet(path).schema

    def exists(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        return self._rows(name, self.tables[name])

    def _rows(self, name: str, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*paths)

    def _next_path(self, name: str) -> str:
        with self._lock:
            self._seq += 1
            # A process that stopped before its commit may have left a folder of the same number.
            return f"{self.root}/{name}/gen={self._seq:06d}-{uuid.uuid4().hex[:8]}"

    def _write(self, name: str, df: DataFrame, day_of: str | None) -> list[str]:
        """Write a new generation and return its folders: one, or with ``day_of`` one for each UTC day."""
        path = self._next_path(name)
        if not day_of:
            df.write.option("compression", "zstd").parquet(path)
            return [path]
        days = df.withColumn("day", F.date_format(day_of, "yyyy-MM-dd")).repartitionByRange(F.col(day_of))
        days.write.option("compression", "zstd").partitionBy("day").parquet(path)
        return [f"{path}/{d}" for d in Folder(self.spark, path).names() if d.startswith("day=")]

    def append(self, name: str, df: DataFrame, day_of: str | None = None) -> DataFrame:
        """Add rows to a table and return them read back.

        With ``day_of``, a timestamp column, each UTC day gets a folder of its own, which
        ``drop_before`` can drop without reading it.
        """
        paths = self._write(name, df, day_of)
        self.tables.setdefault(name, []).extend(paths)
        self.schemas.setdefault(name, df.schema)
        return self._rows(name, paths)

    def replace(self, name: str, df: DataFrame, day_of: str | None = None) -> DataFrame:
        """Write ``df`` as the new content of ``name`` and return it read back."""
        self.tables[name] = self._write(name, df, day_of)
        self.schemas[name] = df.schema
        return self.read(name)

    def drop_before(self, name: str, column: str, cutoff: datetime, by_day: bool = False) -> int:
        """Drop rows whose ``column`` lies before ``cutoff`` and return their number.

        Folders of whole earlier days are only counted, from their files' footers.  Folders of
        the cutoff's own day, and those without a day, are rewritten if they hold such rows,
        with ``by_day`` into a folder for each UTC day.
        """
        cutoff = cutoff.astimezone(timezone.utc)
        last_day = cutoff.strftime("%Y-%m-%d")
        day_of = {p: m[1] if (m := _DAY.search(p)) else last_day for p in self.tables[name]}
        past = [p for p, d in day_of.items() if d < last_day]
        mixed = [p for p, d in day_of.items() if d == last_day]
        dropped = self._rows(name, past).count() if past else 0
        kept = [p for p in self.tables[name] if p not in past]
        if mixed:
            rows = self._rows(name, mixed)
            old = F.coalesce(F.col(column) < F.lit(cutoff), F.lit(False))
            n = rows.where(old).count()
            if n:
                dropped += n
                self.tables[name] = [p for p in kept if p not in mixed]
                self.append(name, rows.where(~old), column if by_day or any(_DAY.search(p) for p in mixed) else None)
                return dropped
        self.tables[name] = kept
        return dropped

    def bytes(self) -> int:
        """Size of the files that the tables consist of now, from file listings alone."""
        folder = Folder(self.spark, self.root)
        return sum(folder.size(p) for p in {p for paths in self.tables.values() for p in paths})

    def add_columns(self, name: str, df: DataFrame) -> None:
        """Widen the stored schema additively: columns of ``df`` missing from the
        table are added (null in old rows); none is dropped."""
        current = self.schemas[name]
        have = {f.name for f in current.fields}
        for f in df.schema.fields:
            if f.name not in have:
                current = current.add(f.name, f.dataType, True)
        self.schemas[name] = current
