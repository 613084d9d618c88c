"""Last arrival wins: the rule the stored table applies on overwrite.

A stored row is keyed by ``(id, date)``. When several readings name the same
key, the one with the highest ``seq`` (the latest arrival) is kept, so a day's
``tmax`` is its last reading, not its highest, and a station's values can
fall. A stored row whose ``seq`` is null predates every reading.

Both operators are a single hash aggregation on the key with ``max_by``:
Spark combines each map task's rows per key before the shuffle, so a hot
station or day shuffles at most one row per key per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.validation import DEGREE_OFFSET
from stationlake.schemas import STATION_COLUMNS

# Ordering keys are DECIMAL(20,0) so that "null seq is oldest" and the
# stored/incoming tie-break fit beside every possible BIGINT seq, while the
# aggregation buffer stays fixed-width (hash aggregation, not sort).
_OLDEST_SQL = "CAST(-9223372036854775809 AS DECIMAL(20,0))"


def arrival_rank(seq: Column | str = "seq", incoming: bool = True) -> Column:
    """Total order of rows competing for one key: by seq, null oldest; on equal seq the stored row stays."""
    s = F.col(seq) if isinstance(seq, str) else seq
    key = F.coalesce(s.cast("decimal(20,0)"), F.expr(_OLDEST_SQL))
    return key * F.lit(2) + F.lit(0 if incoming else 1)


def latest_per_day(candidates: DataFrame, offset: float = DEGREE_OFFSET) -> DataFrame:
    """One row per ``(id, date)`` of accepted readings: the one with the highest seq.

    ``candidates`` has ``id, date, tmax, seq`` (copies allowed). ``tmin`` is
    derived from the winning ``tmax``.
    """
    out = candidates.groupBy("id", "date").agg(
        F.max_by("tmax", "seq").alias("tmax"),
        F.max("seq").alias("seq"),
    )
    return out.select("id", "date", "tmax", (F.col("tmax") - F.lit(offset)).alias("tmin"), "seq")


def merge_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``stored``: per ``(id, date)`` the latest arrival wins.

    Keys absent from ``incoming`` keep their stored row unchanged. The result
    does not depend on how ``incoming`` is cut or ordered, and merging the
    same rows again changes nothing.
    """
    both = stored.select(*STATION_COLUMNS, arrival_rank("seq", incoming=False).alias("_rank")).unionByName(
        incoming.select(*STATION_COLUMNS, arrival_rank("seq", incoming=True).alias("_rank"))
    )
    return _latest_by_rank(both)


def _latest_by_rank(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id", "date").agg(
        F.max_by("tmax", "_rank").alias("tmax"),
        F.max_by("tmin", "_rank").alias("tmin"),
        F.max_by("seq", "_rank").alias("seq"),
    )


def merge_in_order(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The rows of :func:`merge_latest`, in ranges of ``(id, date)`` with dates ascending.

    For sides that hold few rows per key: their rows are dealt to the ranges
    as they are and merged there, so merging and ordering move each row once.
    """
    both = stored.select(*STATION_COLUMNS, F.lit(False).alias("_new")).unionByName(
        incoming.select(*STATION_COLUMNS, F.lit(True).alias("_new"))
    )
    rank = F.when(F.col("_new"), arrival_rank("seq")).otherwise(arrival_rank("seq", incoming=False))
    dealt = both.repartitionByRange("id", "date").withColumn("_rank", rank)
    return _latest_by_rank(dealt).sortWithinPartitions("id", "date")


def daily_extremes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per ``(id, date)`` with an incoming row: highest and lowest incoming tmax, and the one kept after the merge.

    On equal seq the stored row stays. NaN ranks above every number. One aggregation finds all three.
    """
    new = F.col("_new")
    both = incoming.select("id", "date", "tmax", F.lit(True).alias("_new"), arrival_rank("seq").alias("_rank")).unionByName(
        stored.select("id", "date", "tmax", F.lit(False).alias("_new"), arrival_rank("seq", incoming=False).alias("_rank"))
    )
    found = both.groupBy("id", "date").agg(
        F.max(F.when(new, F.col("tmax"))).alias("highest"),
        F.min(F.when(new, F.col("tmax"))).alias("lowest"),
        F.max_by("tmax", "_rank").alias("kept_tmax"),
        F.bool_or("_new").alias("_any"),
    )
    return found.where("_any").drop("_any")


def station_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Change feed of an upsert: keys won by an incoming row, as insert or update.

    The stored side contributes its tmax and a presence flag to the same
    aggregation, so the change feed needs no join.
    """
    both = stored.select(
        "id", "date", "tmax", "seq", arrival_rank("seq", incoming=False).alias("_rank"), F.lit(True).alias("_stored")
    ).unionByName(
        incoming.select(
            "id", "date", "tmax", "seq", arrival_rank("seq", incoming=True).alias("_rank"), F.lit(False).alias("_stored")
        )
    )
    agg = both.groupBy("id", "date").agg(
        F.max_by("_stored", "_rank").alias("won_by_stored"),
        F.max("_stored").alias("had_row"),
        F.max_by(F.when(F.col("_stored"), F.col("tmax")), F.when(F.col("_stored"), F.lit(1))).alias("old_tmax"),
        F.max_by("tmax", "_rank").alias("new_tmax"),
        F.max_by("seq", "_rank").alias("new_seq"),
    )
    return agg.where(~F.col("won_by_stored")).select(
        "id",
        "date",
        F.when(F.col("had_row"), F.lit("update")).otherwise(F.lit("insert")).alias("change"),
        F.when(F.col("had_row"), F.col("old_tmax")).alias("old_tmax"),
        "new_tmax",
        "new_seq",
    )
