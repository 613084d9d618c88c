"""Batch ingest of readings into the stored table.

One run validates the readings, quarantines the rejects, publishes one keyed
message per distinct reading (rejects included, since publishing happens
before storing), upserts the accepted readings with the latest arrival
winning, and reports the accepted count.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.messages import message_key, message_value
from stationlake.functions.validation import rejection_reason
from stationlake.operators.latest import latest_per_day
from stationlake.operators.readings import (
    accepted_candidates,
    accepted_ranks,
    distinct_readings,
    ingest_progress,
    ranks_of_distinct,
    rejects_of_distinct,
)
from stationlake.schemas import REJECTED
from stationlake.sources.store import StationStore
from stationlake.sources.topic import TopicSink

log = logging.getLogger(__name__)

# Progress is reported every this many stored readings.
PROGRESS_EVERY = 100


@dataclass
class IngestResult:
    """Outcome of one ingest run.

    ``progress()`` gives the reading at which the stored count reached each
    multiple of ``PROGRESS_EVERY``, computed only when asked for.
    """

    table: DataFrame
    received: int
    accepted: int
    rejected: int
    readings: DataFrame | None = None

    def progress(self, every: int = PROGRESS_EVERY) -> DataFrame:
        return ingest_progress(self.readings, every)


class Quarantine:
    """Rejected readings, one row per ``seq``, kept as a Parquet table.

    A rejected reading that is already quarantined is not added again, so
    replays and restarts leave a single copy.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._created = False

    def read(self) -> DataFrame:
        self._ensure()
        return self.spark.read.schema(REJECTED).parquet(self.path)

    def _ensure(self) -> None:
        if not self._created:
            self.spark.createDataFrame([], REJECTED).write.mode("append").parquet(self.path)
            self._created = True

    def add(self, rejected: DataFrame) -> None:
        existing = self.read().select("seq")
        fresh = rejected.join(existing, "seq", "left_anti")
        # Materialise before appending: the anti-join reads the folder being written.
        fresh = fresh.checkpoint(eager=True)
        fresh.select(*REJECTED.fieldNames()).write.mode("append").parquet(self.path)


def bound_cut(readings: DataFrame, max_records: int) -> int | None:
    """The seq of the ``max_records``-th accepted reading in seq order; None if there are fewer."""
    ranks = accepted_ranks(readings).where(F.col("stored") == F.lit(max_records))
    return ranks.agg(F.max("seq").alias("cut")).collect()[0]["cut"]


def bound_readings(readings: DataFrame, max_records: int | None) -> DataFrame:
    """Readings up to the ``max_records``-th accepted one in seq order.

    Accepted readings count once per seq; rejected readings before the cut
    stay (they are quarantined, not stored), later ones are dropped. With
    fewer accepted readings than the bound, nothing is dropped. ``None``
    or 0 means no bound.
    """
    cut = bound_cut(readings, max_records) if max_records else None
    return readings if cut is None else readings.where(F.col("seq") <= F.lit(cut))


def ingest_readings(
    readings: DataFrame,
    store: StationStore,
    sink: TopicSink | None = None,
    quarantine: Quarantine | None = None,
    max_records: int | None = None,
    storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
    compact: bool = True,
    batch_id: str | None = None,
    progress_path: str | None = None,
) -> IngestResult:
    """Ingest a batch of readings into ``store`` and return the stored table and counts.

    The feed is deduplicated once and persisted, and every sink reads that
    copy: the topic gets every distinct reading, the quarantine the rejected
    ones, the stored table the accepted ones reduced to one row per key.

    With ``compact=True`` the merged table is written as a new snapshot
    version. With ``compact=False`` the batch is only appended as pending
    batch ``batch_id`` (cheap: the snapshot is not rewritten) and the stored
    state is read as snapshot plus pending batches; run ``store.compact()``
    periodically.

    ``progress_path`` names a table that gets the reading at which the stored
    count reached each multiple of ``PROGRESS_EVERY``.
    """
    bounded = bound_readings(readings, max_records)
    distinct = distinct_readings(bounded, ["seq", "station_id", "date", "degrees", "received_at"]).persist(storage_level)
    try:
        if sink is not None:
            sink.publish(distinct, message_key("station_id"), message_value())
        if quarantine is not None:
            quarantine.add(rejects_of_distinct(distinct))
        if progress_path is not None:
            ranks = ranks_of_distinct(distinct.where(rejection_reason().isNull()))
            ranks.where(F.col("stored") % PROGRESS_EVERY == 0).write.mode("append").parquet(progress_path)
        # Reduce to one row per key before the merge so the snapshot merge carries little.
        incoming = latest_per_day(accepted_candidates(distinct))
        if compact:
            table = store.upsert(incoming)
        else:
            store.append_batch(incoming, batch_id or uuid.uuid4().hex)
            table = store.read()
        counts = distinct.agg(
            F.count("*").alias("received"), F.count_if(rejection_reason().isNull()).alias("accepted")
        ).collect()[0]
    finally:
        distinct.unpersist()
    received, accepted = int(counts["received"]), int(counts["accepted"])
    log.info("ingest stored %d readings, rejected %d", accepted, received - accepted)
    return IngestResult(table, received, accepted, received - accepted, bounded)
