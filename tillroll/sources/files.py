"""Small files and folder listings in whatever store Spark reads and writes."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """One folder of a shared store, reached through Hadoop's file system interface."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._at("").getFileSystem(self._conf)

    def _at(self, name: str):
        return self._hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)

    def names(self, below: str = "") -> list[str]:
        """Names of the entries of the folder, or of one below it; none if it does not exist."""
        path = self._at(below)
        return sorted(s.getPath().getName() for s in self._files.listStatus(path)) if self._files.exists(path) else []

    def read(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Write a file that appears whole or not at all; fails if the name is taken."""
        draft = self._at(f".{uuid.uuid4().hex}")
        stream = self._files.create(draft, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        context = self._hadoop.fs.FileContext.getFileContext(self._at("").toUri(), self._conf)
        context.rename(draft, self._at(name), self._gateway.new_array(self._hadoop.fs.Options.Rename, 0))

    def size(self, path: str) -> int:
        """Bytes of all files under ``path``, from the listing alone."""
        path = self._hadoop.fs.Path(path)
        return path.getFileSystem(self._conf).getContentSummary(path).getLength()
