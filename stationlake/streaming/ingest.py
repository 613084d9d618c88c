"""Continuous ingest of the reading feed with Structured Streaming.

Each micro-batch keeps one row per ``seq`` and drops what an earlier one handled, which a
compact table of seen numbers tells (no watermark: a redelivered copy may come at any time,
and late readings are accepted whatever their date). What is left is persisted once and
written to every sink from that copy:

1. every reading is published to the topic (rejects included),
2. rejects go to the quarantine, in a folder per batch,
3. accepted readings, reduced to the latest per ``(id, date)``, are appended
   to the stored table as a pending batch,
4. the batch's accepted count is recorded.

All writes of a batch go to folders named by the batch id, so a micro-batch
replayed after a failure overwrites its own output and changes nothing.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from stationlake.functions.messages import message_key, message_value
from stationlake.functions.validation import rejection_reason
from stationlake.operators.latest import latest_per_day
from stationlake.operators.readings import accepted_candidates, distinct_readings, rejects_of_distinct
from stationlake.plans.ingest import bound_cut
from stationlake.schemas import REJECTED
from stationlake.sources.store import StationStore
from stationlake.sources.topic import TopicSink
from stationlake.streaming.seen import SeenReadings

log = logging.getLogger(__name__)

BATCH_COUNTS = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("received", LongType()),
        StructField("accepted", LongType()),
        StructField("last_seq", LongType()),
    ]
)
_BATCH = StructField("batch", LongType())


def _overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


@dataclass
class StreamIngest:
    """The per-batch work of the streaming ingest, and its bookkeeping tables.

    ``root`` belongs to one stream. Several streams may share ``store``: each
    names its batches by its query's id, which the checkpoint keeps.
    """

    spark: SparkSession
    store: StationStore
    root: str
    sink: TopicSink | None = None
    max_records: int | None = None
    summaries: list = field(default_factory=list)
    finished: bool = field(default=False, init=False)

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def counts_path(self) -> str:
        return f"{self.root}/counts"

    def __post_init__(self) -> None:
        for schema, path in ((BATCH_COUNTS, self.counts_path), (REJECTED, self.quarantine_path)):
            empty = self.spark.createDataFrame([], StructType([*schema.fields, _BATCH]))
            empty.write.mode("ignore").partitionBy("batch").parquet(path)
        self.seen = SeenReadings(self.spark, f"{self.root}/seen")

    def counts(self) -> DataFrame:
        return self.spark.read.schema(StructType([*BATCH_COUNTS.fields, _BATCH])).parquet(self.counts_path)

    def quarantine(self) -> DataFrame:
        rejected = self.spark.read.schema(StructType([*REJECTED.fields, _BATCH])).parquet(self.quarantine_path)
        return rejected.select(*REJECTED.fieldNames())

    def _stored_before(self, batch_id: int) -> int:
        row = self.counts().where(F.col("batch") < batch_id).agg(F.sum("accepted").alias("n")).collect()[0]
        return int(row["n"] or 0)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of readings; copies of readings already handled change nothing."""
        received = distinct_readings(batch).persist(StorageLevel.MEMORY_AND_DISK)
        b = held = self.seen.unseen(received, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        reached = False
        try:
            if self.max_records:
                allowance = self.max_records - self._stored_before(batch_id)
                if allowance <= 0:
                    self.finished = True
                    return
                cut = bound_cut(b, allowance)
                if cut is not None:
                    b = b.where(F.col("seq") <= F.lit(cut))
                    reached = True
            if self.sink is not None:
                self.sink.publish(b, message_key("station_id"), message_value())
            _overwrite_batch(rejects_of_distinct(b), self.quarantine_path, batch_id)
            stored = latest_per_day(accepted_candidates(b))
            stream = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            self.store.append_batch(stored, f"{stream}-{batch_id}")
            for summary in self.summaries:
                summary.update(stored.select("id"), batch_id)
            counts = b.agg(
                F.count("*").alias("received"),
                F.count_if(rejection_reason().isNull()).alias("accepted"),
                F.max("seq").alias("last_seq"),
            ).select(F.lit(batch_id).cast("bigint").alias("batch_id"), "received", "accepted", "last_seq")
            _overwrite_batch(counts, self.counts_path, batch_id)
            self.seen.add(held, batch_id)
            log.info("batch %d stored", batch_id)
            # Only now, with every write of the batch done, may the query be stopped.
            self.finished = reached
        finally:
            held.unpersist()
            received.unpersist()


def start_stream_ingest(
    readings_stream: DataFrame,
    ingest: StreamIngest,
    checkpoint: str,
    trigger: dict[str, object] | None = None,
) -> StreamingQuery:
    """Start the checkpointed streaming ingest; ``trigger`` defaults to availableNow."""
    writer = readings_stream.writeStream.foreachBatch(ingest.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_until_done(query: StreamingQuery, ingest: StreamIngest) -> None:
    """Wait for an availableNow stream, or stop a bounded one once its bound is reached."""
    if ingest.max_records:
        while query.isActive and not ingest.finished:
            query.awaitTermination(1)
        if query.isActive:
            query.stop()
    else:
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
