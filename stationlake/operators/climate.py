"""Comparing stations with each other: sensors that changed, and means that missing days don't distort.

A station has at most one stored row a day, so one station's rows are bounded by the calendar, and so is
a table with one value a day. The stations of one day are not.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.operators.lookups import _prefix_sum_by_key

COLDEST = -273.15
"""Absolute zero in °C; lower values are sentinels."""
PRECISE = 1e-13
"""The fit ends when no day's mean error is larger, as a share of the largest value."""


def _finite(column: str) -> Column:
    c = F.col(column)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))


def daily_medians(rows: DataFrame) -> DataFrame:
    """The exact lower median of tmax over all stations of each day, as (date, median).

    It comes from running counts over partitions, so a day with very many stations spans many tasks.
    """
    counts = rows.groupBy("date", "tmax").agg(F.count("*").alias("stations"))
    reached = _prefix_sum_by_key(counts, ["date"], ["tmax"], "stations").withColumn("upto", F.col("_before") + F.col("stations"))
    sizes = counts.groupBy("date").agg(F.sum("stations").alias("n"))
    return reached.join(sizes, "date").where(F.col("upto") * 2 >= F.col("n")).groupBy("date").agg(F.min("tmax").alias("median"))


def sensor_breaks(stations: DataFrame) -> DataFrame:
    """The day from which each station's values shift most against all others, by Pettitt's rank test.

    Weather moves all stations of a day, so each value counts as its deviation from the day's median. ``strength`` is
    the test's statistic, ``p_value`` how likely chance alone reaches it, and ``shift`` the median deviation from
    ``break_date`` on less that before. Stations with fewer than two finite values are left out.
    """
    rows = stations.where(_finite("tmax")).select("id", "date", "tmax")
    # Adding zero turns a negative zero into zero, so that both share a rank.
    rows = rows.join(daily_medians(rows), "date").select("id", "date", (F.col("tmax") - F.col("median") + F.lit(0.0)).alias("deviation"))
    station = Window.partitionBy("id")
    by_size, by_date = station.orderBy("deviation"), station.orderBy("date")
    ties = F.count("*").over(by_size.rangeBetween(Window.currentRow, Window.currentRow))
    rows = rows.withColumn("twice_rank", 2 * F.rank().over(by_size) + ties - 1)
    rows = rows.withColumns({"k": F.row_number().over(by_date), "sum": F.sum("twice_rank").over(by_date), "n": F.count("*").over(station)})
    strength = F.abs(F.col("sum") - F.col("k") * (F.col("n") + 1))
    rows = rows.where("n > 1").withColumn("best", F.max(F.struct(strength.alias("strength"), (-F.col("k")).alias("k"))).over(station))
    rows = rows.withColumn("later", F.col("k") > -F.col("best.k"))
    found = rows.groupBy("id").agg(
        F.count("*").alias("days"),
        F.min(F.when(F.col("later"), F.col("date"))).alias("break_date"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY deviation) FILTER (WHERE later)").alias("after"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY deviation) FILTER (WHERE NOT later)").alias("before"),
        F.first("best.strength").alias("strength"),
    )
    n, s = F.col("days").cast("double"), F.col("strength").cast("double")
    chance = F.least(F.lit(1.0), 2 * F.exp(-6 * s * s / (n * n * n + n * n)))
    return found.select("id", "days", "break_date", (F.col("after") - F.col("before")).alias("shift"), "strength", chance.alias("p_value"))


def station_histories(stations: DataFrame) -> DataFrame:
    """One row a station with its days, as numbers, and their values, without nulls, infinities and sentinels."""
    rows = stations.where(_finite("tmax") & (F.col("tmax") >= COLDEST))
    rows = rows.groupBy("id").agg(F.collect_list(F.struct(F.unix_date("date").alias("day"), "tmax")).alias("rows"))
    return rows.select("id", F.col("rows.day").alias("days"), F.col("rows.tmax").alias("tmax"))


def _unpacked(batch: pa.RecordBatch, days: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each station's rows start, how many they are, and each row's place in ``days`` and value."""
    sizes = pc.list_value_length(batch.column("days")).to_numpy()
    place = np.searchsorted(days, batch.column("days").flatten().to_numpy())
    return np.cumsum(sizes) - sizes, sizes, place, batch.column("tmax").flatten().to_numpy()


def _by_day(histories: DataFrame, days: np.ndarray, start: np.ndarray, change: Callable[..., None], merge: Callable[[str], Column]) -> np.ndarray:
    """One pass over all stations: every task changes its own copy of ``start``, a value for each day, and the copies are merged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = start.copy(), np.zeros(len(days), bool)
        for batch in batches:
            if batch.num_rows:
                rows = _unpacked(batch, days)
                seen[rows[2]] = True
                change(own, *rows)
        yield pa.RecordBatch.from_pydict({"place": np.flatnonzero(seen), "value": own[seen].astype(float)})

    merged = histories.select("days", "tmax").mapInArrow(run, "place long, value double").groupBy("place").agg(merge("value").alias("value")).toPandas()
    out = np.zeros(len(days))
    out[merged["place"].to_numpy()] = merged["value"].to_numpy()
    return out


def _networks(histories: DataFrame, days: np.ndarray) -> np.ndarray:
    """For each day the first day it is linked to by stations that reported on both, directly or through others."""

    def join(first: np.ndarray, begin: np.ndarray, sizes: np.ndarray, place: np.ndarray, _: np.ndarray) -> None:
        while True:
            least = np.repeat(np.minimum.reduceat(first[place], begin), sizes)
            if (first[place] == least).all():
                return
            np.minimum.at(first, first[place], least)  # a day's first day moves too, and takes all that name it along
            np.minimum.at(first, place, least)
            first[:] = first[first]

    first = np.arange(len(days))
    while True:
        found = _by_day(histories, days, first, join, F.min).astype(int)
        if (found == first).all():
            return first
        first = found


def _day_values(histories: DataFrame, days: np.ndarray, counts: np.ndarray, largest: float) -> np.ndarray:
    """Least-squares day values, as shares of ``largest``, by conjugate gradients.

    Each station's own value is its mean remainder, so only the day values are unknown, and each step is one pass.
    """
    nothing = np.zeros(len(days))

    def remainders(values: Callable[..., np.ndarray]) -> np.ndarray:
        def add(total: np.ndarray, begin: np.ndarray, sizes: np.ndarray, place: np.ndarray, tmax: np.ndarray) -> None:
            x = values(place, tmax)
            total += np.bincount(place, x - np.repeat(np.add.reduceat(x, begin) / sizes, sizes), len(total))

        return _by_day(histories, days, nothing, add, F.sum)

    found, error = nothing, remainders(lambda place, tmax: tmax / largest)
    step = near = error / counts
    for _ in range(2 * len(days)):  # as many steps as days are enough but for rounding
        if np.abs(near).max() <= PRECISE:
            break
        moved = remainders(lambda place, tmax, step=step: step[place])
        length = (error @ near) / (step @ moved)
        before = error @ near
        found, error = found + length * step, error - length * moved
        near = error / counts
        step = near + (error @ near) / before * step
    return found


def comparable_station_means(histories: DataFrame) -> DataFrame:
    """Station means that can be compared although stations miss different days.

    ``histories`` comes from :func:`station_histories` and is read many times, so pass a written table. Each value is taken as
    its station's value plus its day's, fitted with the least squared error; ``adjusted_mean`` is the station's value. Stations
    are comparable within a ``network``, named by its smallest id: those linked by shared days, directly or through others.
    """
    counted = histories.select(F.explode("days").alias("day")).groupBy("day").count().orderBy("day").toPandas()
    days, counts = counted["day"].to_numpy(), counted["count"].to_numpy()
    largest = histories.agg(F.max(F.array_max(F.transform("tmax", F.abs)))).first()[0] or 1.0
    first, effect = np.zeros(0, int), np.zeros(0)
    if len(days):
        first, effect = _networks(histories, days), _day_values(histories, days, counts, largest)
        # The day values of a network cancel out over its rows.
        rows = np.maximum(1, np.bincount(first, counts, len(days)))
        effect = effect - (np.bincount(first, counts * effect, len(days)) / rows)[first]

    def means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                begin, sizes, place, tmax = _unpacked(batch, days)
                mean = lambda x: np.add.reduceat(x / largest, begin) / sizes * largest
                found = {"id": batch.column("id"), "first": first[place[begin]], "days": sizes.astype(np.int64)}
                yield pa.RecordBatch.from_pydict(found | {"plain_mean": mean(tmax), "adjusted_mean": mean(tmax - effect[place] * largest)})

    found = histories.mapInArrow(means, "id string, first long, days long, plain_mean double, adjusted_mean double")
    # At most as many networks as days.
    names = found.groupBy("first").agg(F.min("id").alias("network"))
    return found.join(F.broadcast(names), "first").select("id", "network", "days", "plain_mean", "adjusted_mean")
