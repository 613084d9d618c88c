"""Consuming the keyed topic as a stream into the stored table.

Each micro-batch is decoded once; undecodable and invalid messages are
quarantined with their partition and offset, and the batch's accepted
readings, reduced to the latest message per ``(id, date)`` in topic order,
are written as a delta named by the batch id (replays overwrite it). Topic
order is global, so the stored table is simply the stored rows merged with
all deltas, every message being newer than every stored row; ``store_into``
writes that as a new version of the table and can run as often as wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlake.operators.messages import (
    decode_messages,
    decoded_candidates,
    latest_topic_state,
    merge_topic_candidates,
    quarantined_messages,
)
from stationlake.sources.store import StationStore

_DELTAS = "id string, date date, tmax double, tmin double, _pos decimal(38,0), _ts bigint, batch bigint"


class TopicIngest:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        spark.createDataFrame([], _DELTAS).write.mode("ignore").partitionBy("batch").parquet(self.deltas_path)

    @property
    def deltas_path(self) -> str:
        return f"{self.root}/deltas"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Held decoded: a filter on decoded fields would otherwise parse each message once per use of a field.
        b = decode_messages(batch, "timestamp").persist()
        try:
            bad = quarantined_messages(b).withColumn("batch", F.lit(batch_id).cast("bigint"))
            (
                bad.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch")
                .parquet(f"{self.root}/quarantine")
            )
            delta = latest_topic_state(decoded_candidates(b)).withColumn("batch", F.lit(batch_id).cast("bigint"))
            (
                delta.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch")
                .parquet(self.deltas_path)
            )
        finally:
            b.unpersist()

    def stored(self, stations: DataFrame) -> DataFrame:
        """The stored rows merged with every batch's latest messages."""
        deltas = self.spark.read.schema(_DELTAS).parquet(self.deltas_path).drop("batch")
        return merge_topic_candidates(stations, deltas)

    def store_into(self, store: StationStore) -> DataFrame:
        """Write the stored table merged with all messages so far, and return it."""
        return store.replace_with(self.stored(store.snapshot()))


def start_topic_ingest(messages_stream: DataFrame, ingest: TopicIngest, checkpoint: str, trigger=None) -> StreamingQuery:
    writer = messages_stream.writeStream.foreachBatch(ingest.process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
