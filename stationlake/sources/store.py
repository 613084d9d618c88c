"""The stored station-day table: versioned snapshots and pending batches under one folder.

Layout under ``root``::

    versions/             one row per version: where its snapshot lies and which batches it holds
    snapshots/<version>/  a compact snapshot, rows grouped by id, dates ascending
    pending/batch=<name>/ ingested batches, one folder per batch

An existing table can be adopted in place as the first snapshot; nothing is
ever written beside it.

The newest row of ``versions`` names the current snapshot, so any later
application that opens the same folder sees the same table. The stored state
is the snapshot merged with the batches it does not hold yet, the latest
arrival winning per ``(id, date)``. Ingest appends a batch (replaying a batch
overwrites only that batch, so replays are harmless). Compaction writes the
merged state as a new version and names the batches it read; a batch that
lands meanwhile stays pending. Folders of batches that a version holds are
not read again and can be removed by the owner.

The catalog table ``<namespace>.<table>`` follows the current snapshot, for SQL.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from stationlake.operators.latest import merge_in_order, merge_latest
from stationlake.schemas import STATION_COLUMNS, STATIONS

PENDING = StructType([*STATIONS.fields, StructField("batch", StringType())])
VERSIONS = StructType(
    [
        StructField("number", LongType()),
        StructField("location", StringType()),
        StructField("batches", ArrayType(StringType())),
    ]
)
_DDL = "id STRING, date DATE, tmax DOUBLE, tmin DOUBLE, seq BIGINT"


def write_grouped(rows: DataFrame, path: str) -> None:
    """Write rows grouped by station with dates ascending.

    Ranges are cut on ``(id, date)`` so that a station with a great many days
    spreads over several files instead of one task; Parquet row-group
    statistics on ``id`` then let a single-station filter skip most files.
    """
    ordered = rows.select(*STATION_COLUMNS).repartitionByRange("id", "date").sortWithinPartitions("id", "date")
    write_ordered(ordered, path)


def write_ordered(rows: DataFrame, path: str) -> None:
    """Write rows that already lie in the order of :func:`write_grouped`."""
    rows.select(*STATION_COLUMNS).write.mode("errorifexists").parquet(path)


class StationStore:
    """A stored station-day table that supports keyed upserts and compaction."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "weather", table: str = "stations"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self.table = table

    @property
    def name(self) -> str:
        return f"{self.namespace}.{self.table}"

    @property
    def _versions_path(self) -> str:
        return f"{self.root}/versions"

    @property
    def _pending_path(self) -> str:
        return f"{self.root}/pending"

    def _current(self) -> Row | None:
        """The newest version, or None before the first."""
        versions = self.spark.read.schema(VERSIONS).parquet(self._versions_path)
        newest = F.max_by(F.struct(*VERSIONS.fieldNames()), F.struct("number", "location"))
        return versions.agg(newest.alias("newest")).first()["newest"]

    def _publish(self, location: str, number: int, batches: list[str]) -> None:
        """Make the snapshot at ``location``, holding ``batches``, the current version."""
        row = self.spark.createDataFrame([(number, location, batches)], VERSIONS)
        row.coalesce(1).write.mode("append").parquet(self._versions_path)

    def _register(self) -> None:
        """Point the catalog table at the current snapshot."""
        location = self.location()
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION '{self.root}/catalog'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({_DDL}) USING parquet LOCATION '{location}'")
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(self.name)

    def setup(self, initial: DataFrame | None = None, location: str | None = None) -> DataFrame:
        """Create the namespace and the table if absent; never touches existing rows.

        A new table adopts the Parquet data at ``location`` in place (an
        existing stations table, read but never written), or starts from a
        grouped copy of ``initial``, or empty. Safe to repeat, also from
        another application.
        """
        self.spark.createDataFrame([], VERSIONS).write.mode("ignore").parquet(self._versions_path)
        self.spark.createDataFrame([], PENDING).write.mode("ignore").partitionBy("batch").parquet(self._pending_path)
        if self._current() is None:
            if location is None:
                location = self._new_version()
                write_grouped(initial if initial is not None else self.spark.createDataFrame([], STATIONS), location)
            self._publish(location, 0, [])
        self._register()
        return self.snapshot()

    def _new_version(self) -> str:
        return f"{self.root}/snapshots/{uuid.uuid4().hex}"

    def location(self) -> str:
        return self._current()["location"]

    def _snapshot_of(self, version: Row) -> DataFrame:
        return self.spark.read.schema(STATIONS).parquet(version["location"]).select(*STATION_COLUMNS)

    def _batches(self) -> DataFrame:
        return self.spark.read.schema(PENDING).parquet(self._pending_path)

    def snapshot(self) -> DataFrame:
        """The current compact snapshot, without pending batches."""
        return self._snapshot_of(self._current())

    def pending(self) -> DataFrame:
        """Rows of the batches that the current snapshot does not hold."""
        return self._pending_of(self._current())

    def _pending_of(self, version: Row) -> DataFrame:
        return self._batches().where(~F.col("batch").isin(version["batches"])).select(*STATION_COLUMNS)

    def pending_batches(self) -> int:
        """How many batches the current snapshot does not hold."""
        return self._batches().where(~F.col("batch").isin(self._current()["batches"])).select("batch").distinct().count()

    def read(self) -> DataFrame:
        """The stored state: snapshot merged with pending batches, one row per (id, date)."""
        version = self._current()
        return merge_latest(self._snapshot_of(version), self._pending_of(version))

    def read_where(self, condition) -> DataFrame:
        """The stored state restricted by ``condition`` on the key columns.

        The condition is applied to both the snapshot and the pending batches
        before the merge, so it reaches the Parquet scans.
        """
        version = self._current()
        return merge_latest(self._snapshot_of(version).where(condition), self._pending_of(version).where(condition))

    def append_batch(self, rows: DataFrame, batch_id: str | int) -> None:
        """Add a batch of incoming rows ``(id, date, tmax, tmin, seq)``.

        Writing the same batch id again replaces that batch only, so every
        writer needs names of its own. A batch that is already compacted may
        be replayed but not given other rows.
        """
        self.append_batches(rows.withColumn("batch", F.lit(str(batch_id))))

    def append_batches(self, rows: DataFrame, batch_col: str = "batch") -> None:
        """Add several batches at once; ``batch_col`` names each row's batch."""
        out = rows.select(*STATION_COLUMNS, F.col(batch_col).cast("string").alias("batch"))
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(self._pending_path)
        )

    def compact(self) -> DataFrame:
        """Fold the pending batches into a new snapshot version.

        The list of batches comes from the same file listing as the rows
        merged, so a batch that arrives meanwhile is left for the next run.
        """
        version, batches = self._current(), self._batches()
        held = [r["batch"] for r in batches.select("batch").distinct().collect()]
        fresh = batches.where(~F.col("batch").isin(version["batches"])).select(*STATION_COLUMNS)
        return self._replace(version, merge_in_order(self._snapshot_of(version), fresh), held, write_ordered)

    def upsert(self, incoming: DataFrame) -> DataFrame:
        """Keep incoming rows as a batch, then compact; a run that fails in between loses nothing."""
        self.append_batch(incoming, uuid.uuid4().hex)
        return self.compact()

    def replace_with(self, rows: DataFrame) -> DataFrame:
        """Publish ``rows`` as the new snapshot; pending batches stay pending."""
        version = self._current()
        return self._replace(version, rows, version["batches"])

    def _replace(self, version: Row, rows: DataFrame, batches: list[str], write=write_grouped) -> DataFrame:
        location = self._new_version()
        write(rows, location)
        self._publish(location, version["number"] + 1, batches)
        self._register()
        return self.snapshot()
