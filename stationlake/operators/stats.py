"""Per-station statistics and maxima of the stored table.

NaN is a value that ranks above every number, as in Spark's ordering, so one
NaN makes a station's maximum and mean NaN; nulls are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationlake.functions.validation import has_station, is_complete

# View name the statistics SQL reads.
STATS_VIEW = "weather_data"

# Per-station statistics asked as SQL text over the stored table's view.
STATION_STATS_SQL = """
SELECT
    id,
    COUNT(*) AS record_count,
    AVG(tmax) AS avg_temp,
    MAX(tmax) AS max_temp
FROM weather_data
GROUP BY id
ORDER BY record_count DESC, id ASC
"""


def station_stats(stations: DataFrame, ordered: bool = True) -> DataFrame:
    """Per station: stored days (null tmax included), mean and maximum of tmax.

    Partial aggregation runs beside the scan, so a hot station costs one
    buffer per task, not a hot reducer.
    """
    out = stations.groupBy("id").agg(
        F.count("*").alias("record_count"),
        F.avg("tmax").alias("avg_temp"),
        F.max("tmax").alias("max_temp"),
    )
    return out.orderBy(F.desc("record_count"), F.asc("id")) if ordered else out


def station_stats_sql(spark: SparkSession, stations: DataFrame) -> DataFrame:
    """The same statistics, answered as SQL text over the view ``weather_data``."""
    stations.createOrReplaceTempView(STATS_VIEW)
    return spark.sql(STATION_STATS_SQL)


def top_stations(stations: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stations with the most stored days, ranked 1..n (ties by id).

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps its best
    ``n`` rows and only those are merged.
    """
    top = station_stats(stations, ordered=False).orderBy(F.desc("record_count"), F.asc("id")).limit(n)
    # The window runs over at most n rows that are already in one partition.
    rank = F.row_number().over(Window.orderBy(F.desc("record_count"), F.asc("id")))
    return top.select(rank.cast("int").alias("rank"), "id", "record_count", "avg_temp", "max_temp")


def station_max(stations: DataFrame, station_id: str | None) -> DataFrame:
    """Exactly one row: the station's largest tmax, or null when it is unknown.

    The equality filter reaches the Parquet scan, and the ungrouped
    aggregate returns one row even when nothing matches.
    """
    if not station_id:
        matching = stations.where(F.lit(False))
    else:
        matching = stations.where(F.col("id") == F.lit(station_id))
    return matching.agg(F.max("tmax").alias("max_temp"))


def station_max_summary(stations: DataFrame) -> DataFrame:
    """Per-station maxima of tmax; the summary that serves lookups."""
    return stations.groupBy("id").agg(F.max("tmax").alias("max_temp"))


def station_series(stations: DataFrame, station_id: str | None) -> DataFrame:
    """One station's stored rows, oldest day first."""
    if not station_id:
        return stations.where(F.lit(False))
    return stations.where(F.col("id") == F.lit(station_id)).orderBy("date")


def stations_preview(stations: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the stored table."""
    return stations.limit(n)


def stations_row_count(stations: DataFrame) -> DataFrame:
    """All rows, rows usable for training, and the emptiness guard, in one scan."""
    return stations.agg(
        F.count("*").alias("rows"),
        F.count_if(is_complete()).alias("complete_rows"),
    ).select("rows", "complete_rows", (F.col("rows") == 0).alias("is_empty"))


def approx_tmax_median(stations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median tmax per station, skipping null and NaN.

    ``percentile_approx`` keeps a bounded quantile sketch per group and
    merges partial sketches, so a hot station never collects its rows.
    """
    usable = stations.where(F.col("tmax").isNotNull() & ~F.isnan("tmax"))
    return usable.groupBy("id").agg(F.percentile_approx("tmax", 0.5, accuracy).alias("median_tmax"))


def lowered_maxima(before: DataFrame, after: DataFrame) -> DataFrame:
    """Stations whose maximum fell (or became null) between two summaries.

    Spark's ordering ranks NaN above every number, which is the rule here.
    """
    b = before.select("id", F.col("max_temp").alias("old_max"))
    a = after.select("id", F.col("max_temp").alias("new_max"))
    joined = b.join(a, "id", "left")
    return joined.where(F.col("old_max").isNotNull() & (F.col("new_max").isNull() | (F.col("new_max") < F.col("old_max"))))


__all__ = [
    "STATION_STATS_SQL",
    "STATS_VIEW",
    "approx_tmax_median",
    "has_station",
    "lowered_maxima",
    "station_max",
    "station_max_summary",
    "station_series",
    "station_stats",
    "station_stats_sql",
    "stations_preview",
    "stations_row_count",
    "top_stations",
]
