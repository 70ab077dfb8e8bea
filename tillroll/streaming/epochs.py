"""Tables a stream writes once per micro-batch, safely replayable.

Each micro-batch (epoch) of a ``foreachBatch`` sink writes its rows to its own
folder ``<root>/epoch=<n>`` with mode ``overwrite``.  A micro-batch that is
replayed after a failure or a restart therefore replaces its own earlier
attempt instead of adding to it, and reads of "everything written before this
micro-batch" filter on the ``epoch`` partition column, so they see neither the
current attempt nor a stale later one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


@dataclass
class EpochTable:
    spark: SparkSession
    root: str
    schema: StructType

    def path(self, epoch: int) -> str:
        return f"{self.root}/epoch={epoch}"

    def write(self, df: DataFrame, epoch: int) -> DataFrame:
        """Write one micro-batch's rows (replacing a previous attempt) and return them read back."""
        df.select(*self.schema.fieldNames()).write.mode("overwrite").option("compression", "zstd").parquet(self.path(epoch))
        return self.spark.read.schema(self.schema).parquet(self.path(epoch))

    def read(self, before: int | None = None) -> DataFrame:
        """All rows written so far, or only those of epochs before ``before``."""
        with_epoch = StructType([*self.schema.fields, StructField("epoch", LongType())])
        try:
            df = self.spark.read.schema(with_epoch).parquet(self.root)
        except AnalysisException:
            # Nothing written yet: the folder does not exist.
            return self.spark.createDataFrame([], with_epoch)
        if before is not None:
            df = df.filter(F.col("epoch") < before)
        return df
