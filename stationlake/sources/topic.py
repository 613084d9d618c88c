"""The keyed topic that every reading is published to.

With ``fmt="kafka"`` messages go to a Kafka topic with acknowledgement from
all replicas and up to ten retries 500 ms apart; this needs the Kafka
connector on the classpath and cannot run without a broker. The default sink
is a Parquet log with the same record shape, partitioned like a topic: all
messages with one key land in one partition, in ``seq`` order. A partition
may span several files, whose names follow the same order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.schemas import TOPIC_LOG

DEFAULT_TOPIC = "temperatures"
DEFAULT_PARTITIONS = 12

# Producer settings: wait for all replicas, retry 10 times 500 ms apart.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "10",
    "kafka.retry.backoff.ms": "500",
}


@dataclass
class TopicSink:
    """Where messages are published: a Parquet log (default) or a Kafka topic."""

    path: str | None = None
    topic: str = DEFAULT_TOPIC
    fmt: str = "parquet"
    partitions: int = DEFAULT_PARTITIONS
    options: dict[str, str] = field(default_factory=dict)

    def _partitioned(self, rows: DataFrame, key: Column) -> DataFrame:
        """Add each row's topic partition, which follows from its key."""
        by_key = F.pmod(F.xxhash64(key), F.lit(self.partitions))
        by_seq = F.pmod(F.xxhash64("seq"), F.lit(self.partitions))
        return rows.withColumn("partition", F.when(key.isNotNull(), by_key).otherwise(by_seq).cast("int"))

    def publish(self, rows: DataFrame, key: Column | None = None, value: Column | None = None) -> None:
        """Publish ``(seq, key, value)`` rows; a failed write fails the job.

        ``key`` and ``value`` may be expressions over other columns. They are
        computed once the rows lie in their order, as a reading takes less room than its message.
        """
        key, value = F.col("key") if key is None else key, F.col("value") if value is None else value
        placed = self._partitioned(rows, key)
        if self.fmt == "kafka":
            # One task sends all messages of a topic partition, so they arrive in seq order.
            records = placed.repartition(self.partitions, "partition").sortWithinPartitions("partition", "seq")
            writer = records.select(key.alias("key"), value.alias("value"), "partition").write.format("kafka").option("topic", self.topic)
            writer.options(**KAFKA_PRODUCER_OPTIONS).options(**self.options).save()
            return
        if self.path is None:
            raise ValueError("a Parquet topic log needs a path")
        records = placed.repartitionByRange("partition", "seq").sortWithinPartitions("partition", "seq").select(
            "seq",
            key.alias("key"),
            value.alias("value"),
            F.lit(self.topic).alias("topic"),
            "partition",
            F.current_timestamp().alias("timestamp"),
        )
        records.write.mode("append").format(self.fmt).options(**self.options).partitionBy("partition").save(self.path)

    def read_back(self, spark: SparkSession) -> DataFrame:
        """Messages in the topic as ``(key, value, ...)`` records."""
        if self.fmt == "kafka":
            opts = {"subscribe": self.topic, "startingOffsets": "earliest", **self.options}
            return spark.read.format("kafka").options(**opts).load()
        return spark.read.format(self.fmt).schema(TOPIC_LOG).load(self.path)
