"""Operators on the raw reading feed: dedupe, typing, validation and audits.

The feed may deliver a reading more than once; copies share ``seq`` and are
identical in every column, so a reading is identified by ``seq`` alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType
from pyspark.sql.window import Window

from stationlake.functions.validation import (
    DEGREE_OFFSET,
    has_station,
    parse_day,
    rejection_reason,
)

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(_MICROS_PER_DAY)).cast("int"))


def distinct_readings(readings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per reading, values exactly as given.

    Copies are identical in every column, so grouping on the needed columns
    (``seq`` among them) is exact. Floating-point columns are carried with
    ``first`` rather than grouped on, because grouping normalises them
    (``-0.0`` would come out as ``0.0``). It plans as a hash aggregate with
    map-side combining, so copies collapse before the shuffle.
    """
    cols = columns or readings.columns
    if "seq" not in cols:
        cols = ["seq", *cols]
    floating = {f.name for f in readings.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    keys = [c for c in cols if c not in floating]
    carried = [F.first(c).alias(c) for c in cols if c in floating]
    if not carried:
        return readings.select(*cols).distinct()
    return readings.groupBy(*keys).agg(*carried).select(*cols)


def typed_readings(readings: DataFrame, offset: float = DEGREE_OFFSET) -> DataFrame:
    """Every distinct reading, typed: station becomes ``id`` and the date text a date."""
    return distinct_readings(readings).select(
        "seq",
        F.col("station_id").alias("id"),
        parse_day("date").alias("date"),
        "degrees",
        F.col("degrees").alias("tmax"),
        (F.col("degrees") - F.lit(offset)).alias("tmin"),
        "received_at",
    )


def accepted_candidates(readings: DataFrame, offset: float = DEGREE_OFFSET, with_received: bool = False) -> DataFrame:
    """Storable readings as stored rows ``(id, date, tmax, tmin, seq)``, copies kept.

    Copies are harmless for the last-arrival merge, which keeps one row per
    key, so no dedupe shuffle is spent here.
    """
    cols = [
        F.col("station_id").alias("id"),
        parse_day("date").alias("date"),
        F.col("degrees").alias("tmax"),
        (F.col("degrees") - F.lit(offset)).alias("tmin"),
        "seq",
    ]
    if with_received:
        cols.append("received_at")
    return readings.where(rejection_reason().isNull()).select(*cols)


def accepted_readings(readings: DataFrame, offset: float = DEGREE_OFFSET) -> DataFrame:
    """One row per distinct storable reading, typed, with tmax and tmin derived."""
    acc = distinct_readings(
        readings.where(rejection_reason().isNull()), ["seq", "station_id", "date", "degrees", "received_at"]
    )
    return accepted_candidates(acc, offset, with_received=True).select("seq", "id", "date", "tmax", "tmin", "received_at")


def rejects_of_distinct(readings: DataFrame) -> DataFrame:
    """Unstorable readings with their first failing reason, for readings already one row per seq."""
    return readings.select("seq", "station_id", "date", "degrees", rejection_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def rejected_readings(readings: DataFrame) -> DataFrame:
    """Quarantine: each distinct unstorable reading with the first reason it fails."""
    rejected = readings.where(rejection_reason().isNotNull())
    return rejects_of_distinct(distinct_readings(rejected, ["seq", "station_id", "date", "degrees"]))


def rejection_report(readings: DataFrame) -> DataFrame:
    """Distinct rejected readings and distinct station texts per reason."""
    rej = rejected_readings(readings)
    return rej.groupBy("reason").agg(
        F.count("*").alias("readings"),
        F.countDistinct("station_id").alias("stations"),
    )


def ingest_count(readings: DataFrame) -> DataFrame:
    """Distinct readings received, accepted and rejected, in one row.

    Copies collapse in a first aggregation on ``seq`` (combined map-side);
    the totals are then plain sums, so they add up over any cut of the feed.
    """
    per_seq = readings.groupBy("seq").agg(F.max(rejection_reason().isNull().cast("int")).alias("acc"))
    totals = per_seq.agg(F.count("*").alias("received"), F.coalesce(F.sum("acc"), F.lit(0)).cast("bigint").alias("accepted"))
    return totals.select("received", "accepted", (F.col("received") - F.col("accepted")).alias("rejected"))


def redelivered_readings(readings: DataFrame) -> DataFrame:
    """Readings delivered more than once, with the number of copies.

    Copies are identical, so grouping on ``(seq, station_id)`` is grouping on
    ``seq``; it keeps the aggregate hash-based.
    """
    return (
        readings.groupBy("seq", "station_id")
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .select("seq", "station_id", "copies")
    )


def late_arrivals(readings: DataFrame) -> DataFrame:
    """Per station, accepted readings dated before or after the UTC day they arrived."""
    acc = distinct_readings(readings.where(rejection_reason().isNull()), ["seq", "station_id", "date", "received_at"])
    lag = F.datediff(utc_day("received_at"), parse_day("date"))
    flagged = acc.select(F.col("station_id").alias("id"), lag.alias("lag"))
    out = flagged.groupBy("id").agg(
        F.count_if(F.col("lag") > 0).alias("late_readings"),
        F.coalesce(F.max(F.when(F.col("lag") > 0, F.col("lag"))), F.lit(0)).cast("int").alias("max_days_late"),
        F.count_if(F.col("lag") < 0).alias("ahead_readings"),
    )
    return out.where((F.col("late_readings") > 0) | (F.col("ahead_readings") > 0))


def overwrite_audit(readings: DataFrame) -> DataFrame:
    """Per station: accepted readings, distinct days, readings overwritten, most on one day."""
    acc = readings.where(rejection_reason().isNull()).select(
        F.col("station_id").alias("id"), parse_day("date").alias("date"), "seq"
    )
    per_day = acc.groupBy("id", "date").agg(F.countDistinct("seq").alias("n"))
    return per_day.groupBy("id").agg(
        F.sum("n").cast("bigint").alias("readings"),
        F.count("*").alias("days"),
        (F.sum("n") - F.count("*")).cast("bigint").alias("overwritten"),
        F.max("n").cast("bigint").alias("max_per_day"),
    )


def approx_distinct_stations(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct accepted station texts; one partial sketch per task."""
    acc = readings.where(rejection_reason().isNull())
    return acc.agg(F.approx_count_distinct("station_id", rsd).cast("bigint").alias("stations"))


__all__ = [
    "accepted_candidates",
    "accepted_readings",
    "approx_distinct_stations",
    "distinct_readings",
    "has_station",
    "ingest_count",
    "late_arrivals",
    "overwrite_audit",
    "redelivered_readings",
    "rejected_readings",
    "rejection_report",
    "typed_readings",
    "utc_day",
]


def accepted_ranks(readings: DataFrame) -> DataFrame:
    """Distinct accepted readings numbered 1, 2, ... in seq order, as ``(stored, seq, received_at)``.

    No global window: the readings are range-partitioned and sorted on seq and
    pinned with a checkpoint together with their partition and place in it. A
    row's number is its place plus the sizes of earlier partitions, which are
    counted (one row per partition).
    """
    return ranks_of_distinct(distinct_readings(readings.where(rejection_reason().isNull()), ["seq", "received_at"]))


def ranks_of_distinct(accepted: DataFrame) -> DataFrame:
    """The numbers of :func:`accepted_ranks`, for accepted readings that are already one row per seq."""
    ranged = (
        accepted.select("seq", "received_at").repartitionByRange("seq")
        .sortWithinPartitions("seq")
        .withColumn("_place", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # The generated id holds the partition above bit 33 and the row's place, from 0, below it.
    ranged = ranged.withColumns(
        {"_part": F.shiftright("_place", 33), "_place": F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))}
    )
    sizes = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    # One row per partition: a window over them is tiny and its size is bounded.
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_start"))
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        "stored", F.col("_start") + F.col("_place") + F.lit(1)
    )
    return numbered.select(F.col("stored").cast("bigint").alias("stored"), "seq", "received_at")


def ingest_progress(readings: DataFrame, every: int = 100) -> DataFrame:
    """The reading at which the stored count reaches each multiple of ``every``."""
    ranks = accepted_ranks(readings)
    return ranks.where(F.col("stored") % F.lit(every) == 0)


def rejections_by_station(readings: DataFrame) -> DataFrame:
    """Per station text, distinct readings rejected for a bad date or a missing value.

    Readings without a station have no station to report on and are left
    out; stations with no rejection do not appear.
    """
    rej = rejected_readings(readings).where(F.col("reason") != F.lit("no_station"))
    return rej.groupBy("station_id").agg(
        F.count_if(F.col("reason") == F.lit("bad_date")).alias("bad_date"),
        F.count_if(F.col("reason") == F.lit("no_degrees")).alias("no_degrees"),
        F.count("*").alias("rejected"),
    )


def ingest_lag(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per station: accepted readings and the spread of their lag, in whole seconds.

    The lag runs from 00:00 UTC of a reading's date to its arrival, and is
    negative for readings dated ahead. Median and 95th percentile come from
    mergeable sketches, off by at most one in ``accuracy`` of the ranks.
    """
    lag = F.unix_seconds("received_at") - F.unix_date("date").cast("bigint") * 86_400
    return accepted_readings(readings).withColumn("lag", lag).groupBy("id").agg(
        F.count("*").alias("readings"),
        F.min("lag").alias("min_seconds"),
        F.percentile_approx("lag", 0.5, accuracy).alias("median_seconds"),
        F.percentile_approx("lag", 0.95, accuracy).alias("p95_seconds"),
        F.max("lag").alias("max_seconds"),
    )
