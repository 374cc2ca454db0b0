"""An append-only table written one micro-batch at a time, exactly once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class BatchLog:
    """Rows of micro-batch N live under ``path/batch_id=N``."""

    path: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch; a replay of the same batch id replaces the earlier output."""
        df.write.mode("overwrite").parquet(f"{self.path.rstrip('/')}/batch_id={int(batch_id)}")

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """All batches, with a ``batch_id`` column; empty (with ``schema``) before the first batch."""
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
            return spark.createDataFrame([], full)
        return spark.read.schema(full).parquet(self.path)

    def latest(self, spark: SparkSession, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
        """Per key, the row written by the latest batch."""
        w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
        rows = self.read(spark, schema)
        return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "batch_id")
