"""Per-station summaries kept current while the feed streams in.

After each micro-batch only the stations the batch touched are recomputed
from the stored state, and only their rows are written, as a delta named by
the batch id (a replayed batch overwrites its own delta). Readers take, per
station, the row of the newest delta, falling back to the base summary.
Every ``compact_every`` batches the deltas are folded into a new base.

A semi-join restricts the recomputation to the touched stations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.sources.store import StationStore


class LiveSummary:
    """A per-station summary of a stored table, refreshed per micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        store: StationStore,
        path: str,
        summarize: Callable[[DataFrame], DataFrame],
        compact_every: int = 10,
    ):
        self.spark = spark
        self.store = store
        self.path = path.rstrip("/")
        self.summarize = summarize
        self.compact_every = compact_every
        self.base: str | None = None
        self.base_batch = -1

    @property
    def deltas_path(self) -> str:
        return f"{self.path}/deltas"

    def build(self, batch_id: int = -1) -> None:
        """Summarise the whole stored state as the base (at start or after a restart)."""
        target = f"{self.path}/base-{batch_id}"
        summary = self.summarize(self.store.read())
        summary.write.mode("overwrite").parquet(target)
        none = summary.limit(0).withColumn("_v", F.lit(batch_id).cast("bigint"))
        none.write.mode("ignore").partitionBy("_v").parquet(self.deltas_path)
        self.base, self.base_batch = target, batch_id

    def _restricted_state(self, ids: DataFrame) -> DataFrame:
        return self.store.read().join(ids, "id", "left_semi")

    def update(self, touched: DataFrame, batch_id: int) -> None:
        """Recompute the stations in ``touched`` (a frame with column ``id``) after batch ``batch_id``."""
        if self.base is None:
            self.build(batch_id - 1)
        ids = touched.select("id").distinct()
        fresh = self.summarize(self._restricted_state(ids)).withColumn("_v", F.lit(batch_id).cast("bigint"))
        (
            fresh.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_v")
            .parquet(self.deltas_path)
        )
        if self.compact_every and (batch_id - self.base_batch) >= self.compact_every:
            target = f"{self.path}/base-{batch_id}"
            self.current().write.mode("overwrite").parquet(target)
            self.base, self.base_batch = target, batch_id

    def current(self) -> DataFrame:
        """The summary now: per station the newest delta row, else the base row."""
        if self.base is None:
            self.build()
        base = self.spark.read.parquet(self.base)
        cols = [c for c in base.columns if c != "id"]
        both = base.withColumn("_v", F.lit(self.base_batch).cast("bigint"))
        deltas = self.spark.read.schema(both.schema).parquet(self.deltas_path)
        both = both.unionByName(deltas.where(F.col("_v") > F.lit(self.base_batch)))
        latest = both.groupBy("id").agg(*[F.max_by(c, "_v").alias(c) for c in cols])
        return latest.select("id", *cols)
