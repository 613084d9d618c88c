"""The readings a stream has handled, as a compact table of arrival numbers.

A redelivered copy may come at any time, so a stream has to remember every ``seq`` it has
handled. The numbers lie sorted in Parquet files that store only the differences between neighbours: a
dense feed takes a small part of a byte for each reading, a sparse one a few bytes, and nothing stays in memory
between micro-batches.

Each micro-batch writes the numbers it adds to a folder named by its id and reads those of
earlier batches only, so a replayed micro-batch finds what it found before. Now and then all
numbers are sorted together; later batches read those and the additions since, and skip the
files outside the range of their own numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEEN = "seq bigint, batch bigint"
# Parquet settings that store sorted integers as packed differences.
PACKED = {"parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "false"}


class SeenReadings:
    """A lasting set of arrival numbers under ``path``, extended by micro-batches."""

    def __init__(self, spark: SparkSession, path: str, gather_every: int = 20):
        self.spark, self.path, self.gather_every = spark, path.rstrip("/"), gather_every
        for name in ("added", "gathered"):
            spark.createDataFrame([], SEEN).write.mode("ignore").partitionBy("batch").parquet(f"{self.path}/{name}")

    def _numbers(self, name: str) -> DataFrame:
        return self.spark.read.schema(SEEN).parquet(f"{self.path}/{name}")

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> None:
        rows = rows.select("seq").repartitionByRange("seq").sortWithinPartitions("seq").withColumn("batch", F.lit(batch_id).cast("bigint"))
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**PACKED)
        writer.partitionBy("batch").parquet(f"{self.path}/{name}")

    def before(self, batch_id: int) -> DataFrame:
        """Every number handled before a micro-batch, once."""
        gathered = self._numbers("gathered").where(F.col("batch") < batch_id)
        newest = gathered.agg(F.max("batch")).first()[0]
        added = self._numbers("added").where(F.col("batch") < batch_id)
        if newest is None:
            return added.select("seq")
        return gathered.where(F.col("batch") == newest).union(added.where(F.col("batch") > newest)).select("seq")

    def unseen(self, readings: DataFrame, batch_id: int) -> DataFrame:
        """``readings``, one row per seq, without those that an earlier micro-batch handled."""
        first, last = readings.agg(F.min("seq"), F.max("seq")).first()
        if first is None:
            return readings
        return readings.join(self.before(batch_id).where(F.col("seq").between(first, last)), "seq", "left_anti").select(*readings.columns)

    def add(self, readings: DataFrame, batch_id: int) -> None:
        """Remember the readings of a micro-batch, all of them new."""
        self._write(readings, "added", batch_id)
        if (batch_id + 1) % self.gather_every == 0:
            self._write(self.before(batch_id + 1), "gathered", batch_id)
