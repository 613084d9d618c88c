"""Serving a stream of lookup requests from the materialised maxima.

Each micro-batch is answered with a join against the per-station maxima.
Whether a request could be served from an earlier answer needs the first
request per station across all batches. Each batch writes its own first
request per station as a delta (named by batch id, so replays overwrite);
every ``compact_every`` batches the deltas are folded into a base. A batch
looks up only its own stations in the base and later deltas, and a request
is a repeat when an earlier request for the station exists in this batch or
before it. Folding a batch's own firsts into what it reads cannot change a
minimum, so a replayed batch gets the same answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stationlake.functions.validation import has_station
from stationlake.schemas import LOOKUP_ANSWERS

_FIRSTS = StructType([StructField("station_id", StringType()), StructField("first_request", LongType())])
_DELTAS = StructType([*_FIRSTS.fields, StructField("batch", LongType())])
_ANSWERS = StructType([*LOOKUP_ANSWERS.fields, StructField("batch", LongType())])


class LookupService:
    """Answers lookup micro-batches from a persisted summary ``(id, max_temp)``."""

    def __init__(self, spark: SparkSession, summary: DataFrame, root: str, compact_every: int = 10):
        self.spark = spark
        self.summary = summary
        self.root = root.rstrip("/")
        self.compact_every = compact_every
        self.base: str | None = None
        self.base_batch = -1
        spark.createDataFrame([], _DELTAS).write.mode("ignore").partitionBy("batch").parquet(self.deltas_path)
        spark.createDataFrame([], _ANSWERS).write.mode("ignore").partitionBy("batch").parquet(self.answers_path)

    @property
    def answers_path(self) -> str:
        return f"{self.root}/answers"

    @property
    def deltas_path(self) -> str:
        return f"{self.root}/firsts"

    def _earlier_firsts(self, below: int) -> DataFrame:
        """First request per station over the base and the deltas of batches before ``below``."""
        deltas = self.spark.read.schema(_DELTAS).parquet(self.deltas_path)
        firsts = deltas.where((F.col("batch") > F.lit(self.base_batch)) & (F.col("batch") < F.lit(below))).drop("batch")
        if self.base is not None:
            firsts = firsts.unionByName(self.spark.read.schema(_FIRSTS).parquet(self.base))
        return firsts.groupBy("station_id").agg(F.min("first_request").alias("first_request"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        try:
            mine = b.where(has_station("station_id")).groupBy("station_id").agg(F.min("request_id").alias("first_request"))
            earlier = self._earlier_firsts(batch_id).join(mine.select("station_id"), "station_id", "left_semi")
            first = mine.join(earlier.withColumnRenamed("first_request", "earlier_first"), "station_id", "left").select(
                "station_id", F.least("first_request", "earlier_first").alias("first_request")
            )
            keyed = first.join(self.summary, first["station_id"] == self.summary["id"], "left").select(
                "station_id", "first_request", "max_temp"
            )
            out = b.join(keyed, "station_id", "left").select(
                "request_id",
                "station_id",
                "max_temp",
                F.coalesce(
                    F.col("max_temp").isNotNull() & (F.col("request_id") > F.col("first_request")), F.lit(False)
                ).alias("cached"),
            )
            for df, path in ((out, self.answers_path), (mine, self.deltas_path)):
                (
                    df.withColumn("batch", F.lit(batch_id).cast("bigint"))
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("batch")
                    .parquet(path)
                )
            if self.compact_every and batch_id - self.base_batch >= self.compact_every:
                target = f"{self.root}/firsts-base-{batch_id}"
                self._earlier_firsts(batch_id + 1).write.mode("overwrite").parquet(target)
                self.base, self.base_batch = target, batch_id
        finally:
            b.unpersist()

    def answers(self) -> DataFrame:
        return self.spark.read.schema(_ANSWERS).parquet(self.answers_path).select(*LOOKUP_ANSWERS.fieldNames())


def start_lookup_service(
    lookups_stream: DataFrame, service: LookupService, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    writer = lookups_stream.writeStream.foreachBatch(service.process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
