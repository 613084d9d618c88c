"""Answering requests for a station's maximum.

The stored table is summarised once into per-station maxima, kept for reuse
until the table changes, and every request is answered from the summary.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.validation import has_station
from stationlake.operators.stats import station_max_summary


class StationMaxCache:
    """Materialised per-station maxima of a stored table.

    ``summary()`` builds and persists the summary on first use and reports
    through ``was_cached`` whether the call was served from it. After an
    ingest, call ``invalidate()`` (or ``refresh(new_table)``): a maximum can
    fall when a day is overwritten, so the old summary must not be served.
    """

    def __init__(self, stations: DataFrame, storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
        self._stations = stations
        self._level = storage_level
        self._summary: DataFrame | None = None
        self.was_cached = False

    def summary(self) -> DataFrame:
        if self._summary is not None:
            self.was_cached = True
            return self._summary
        self.was_cached = False
        self._summary = station_max_summary(self._stations).persist(self._level)
        self._summary.count()
        return self._summary

    def invalidate(self) -> None:
        if self._summary is not None:
            self._summary.unpersist()
        self._summary = None

    def refresh(self, stations: DataFrame) -> None:
        self.invalidate()
        self._stations = stations

    def lookup(self, station_id: str | None) -> DataFrame:
        """One row ``max_temp`` for a station, served from the summary."""
        s = self.summary()
        if not station_id:
            match = s.where(F.lit(False))
        else:
            match = s.where(F.col("id") == F.lit(station_id))
        return match.agg(F.max("max_temp").alias("max_temp"))


def answer_lookups(lookups: DataFrame, summary: DataFrame) -> DataFrame:
    """Each request with its station's maximum and whether a repeat could be served.

    ``cached`` is true when the answer is not null and an earlier request
    (smaller ``request_id``) asked for the same station text. The first
    request per station is an aggregate, not a window, so a hot station never
    lands in one task; the per-station answers are joined back once.
    """
    asked = lookups.where(has_station("station_id"))
    first = asked.groupBy("station_id").agg(F.min("request_id").alias("first_request"))
    answers = first.join(summary, first["station_id"] == summary["id"], "left").select(
        "station_id", "first_request", "max_temp"
    )
    out = lookups.join(answers, "station_id", "left")
    return out.select(
        "request_id",
        "station_id",
        "max_temp",
        F.coalesce(F.col("max_temp").isNotNull() & (F.col("request_id") > F.col("first_request")), F.lit(False)).alias(
            "cached"
        ),
    )


# Times are microseconds shifted to be non-negative: every Spark timestamp
# lies within 2^58 microseconds of the epoch, so shifted times fit in [0, 2^59).
_SHIFT = 1 << 58
_TOP = 1 << 59
_LEVELS = 60
# Rows that a task of an ordered scan gets, about: more rows make more tasks, not larger ones.
ROWS_PER_TASK = 250_000


def _shl(value: F.Column, bits: F.Column) -> F.Column:
    return F.call_function("shiftleft", value, bits)


def _shr(value: F.Column, bits: F.Column) -> F.Column:
    return F.call_function("shiftright", value, bits)


def _shifted(ts: str) -> F.Column:
    return F.unix_micros(F.col(ts)) + F.lit(_SHIFT)


def validity_intervals(stations: DataFrame, accepted: DataFrame) -> DataFrame:
    """When each stored row or accepted reading was a day's winning value.

    The winner of ``(id, date)`` at time t is the row with the highest seq
    among the stored row (null seq oldest) and the readings received by t.
    In arrival order, a row starts a new winning interval when its seq beats
    every earlier arrival, and the interval ends when the next such row
    arrives. Output ``(id, date, start, end, tmax)`` on the shifted time axis,
    with ``end`` exclusive; rows with null tmax are left out.

    No group is ever one task: rows are cut into ranges of ``(id, date, t,
    rank)``, so a day with a great many readings spans several partitions.
    Running maxima are taken inside each partition, and what earlier (or later)
    partitions contribute is known from the few days that span a border.
    """
    from pyspark.sql.window import Window

    from stationlake.operators.latest import arrival_rank

    stored = stations.select(
        "id", "date", "tmax", arrival_rank("seq", incoming=False).alias("rank"), F.lit(0).cast("bigint").alias("t")
    )
    incoming = accepted.select(
        "id", "date", "tmax", arrival_rank("seq", incoming=True).alias("rank"), _shifted("received_at").alias("t")
    )
    day = ["id", "date"]
    key = ["_pid", *day]
    events, at_borders, width = _in_ranges(stored.unionByName(incoming), day, ["t", "rank"])
    by_part = Window.partitionBy(*day).orderBy("_pid")
    in_part = Window.partitionBy(*key).orderBy("t", "rank")
    earlier = at_borders.groupBy(*key).agg(F.max("rank").alias("_pmax"))
    carry = earlier.select(*key, F.max("_pmax").over(by_part.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))

    # The first row of a range to beat what came before the range also beats the rows before it in the range.
    ahead = at_borders.join(F.broadcast(carry), key, "left").where(F.col("_carry").isNull() | (F.col("rank") > F.col("_carry")))
    firsts = ahead.groupBy(*key).agg(F.min("t").alias("_first"))
    later_first = firsts.select(
        *key, F.min("_first").over(by_part.rowsBetween(1, Window.unboundedFollowing)).alias("_later")
    )
    best = F.greatest("_carry", F.max("rank").over(in_part.rowsBetween(Window.unboundedPreceding, -1)))
    scored = events.repartitionById(width, "_pid").join(F.broadcast(carry), key, "left").withColumn("_best", best)
    winners = scored.where(F.col("_best").isNull() | (F.col("rank") > F.col("_best")))
    following = winners.withColumn("_next", F.lead("t").over(in_part))
    spans = following.join(F.broadcast(later_first), key, "left").select(
        "id", "date", "tmax", F.col("t").alias("start"), F.coalesce("_next", "_later", F.lit(_TOP)).alias("end")
    )
    return spans.where((F.col("start") < F.col("end")) & F.col("tmax").isNotNull())


def interval_blocks(intervals: DataFrame) -> DataFrame:
    """Cover each ``[start, end)`` by its canonical aligned blocks, at most two per level.

    A block ``(k, j)`` spans ``[j * 2^k, (j + 1) * 2^k)``; it is canonical when
    it lies inside the interval and its parent does not. Every time inside
    the interval lies in exactly one canonical block, which is among the time's
    ancestor blocks (one per level), so a stabbing query becomes an
    equi-join. Per ``(id, k, j)`` only the largest value is kept.
    """
    k = F.col("k")
    p = _shl(F.lit(1).cast("bigint"), k)
    s, e = F.col("start"), F.col("end")
    # A canonical block is never longer than the interval: levels above log2(end - start) + 1 cannot hold one.
    top = F.least(F.lit(_LEVELS - 1), F.floor(F.log2((e - s).cast("double"))).cast("int") + F.lit(1))
    levels = intervals.select("id", "tmax", "start", "end", F.explode(F.sequence(F.lit(0), top)).alias("k"))
    first_in = _shr(s + p - F.lit(1), k)
    last_in = _shr(e, k) - F.lit(1)
    cands = levels.select("id", "tmax", "start", "end", "k", F.explode(F.array_distinct(F.array(first_in, last_in))).alias("j"))
    pj = _shr(F.col("j"), F.lit(1))
    p2 = _shl(F.lit(1).cast("bigint"), k + F.lit(1))
    inside = (F.col("j") * p >= s) & ((F.col("j") + F.lit(1)) * p <= e)
    parent_inside = (pj * p2 >= s) & ((pj + F.lit(1)) * p2 <= e)
    blocks = cands.where(inside & ~parent_inside)
    return blocks.groupBy("id", "k", "j").agg(F.max("tmax").alias("block_max"))


def _tasks_for(spark: SparkSession, rows: int) -> int:
    """Tasks to deal so many rows to: the session's shuffle partitions, or more where those would get too many rows each."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def _in_ranges(rows: DataFrame, key: list[str], order: list[str]) -> tuple[DataFrame, DataFrame, int]:
    """``rows`` cut into ranges of ``key + order``, and those of them whose key spans several ranges.

    ``_pid`` numbers the ranges in order. Their number, returned last, grows with the rows, so
    that no task needs more memory when there are more. At most one key spans
    each border between two ranges. Rows with a null in their key are left out.
    """
    spark = rows.sparkSession
    held = rows.dropna(subset=key).persist(StorageLevel.MEMORY_AND_DISK)
    width = _tasks_for(spark, held.count())
    ranged = (
        held.repartitionByRange(width, *key, *order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    )
    held.unpersist()
    # A key that spans ranges is the last of one and the first of another, so two keys a range tell.
    edges = ranged.groupBy("_pid").agg(F.min(F.struct(*key)).alias("_first"), F.max(F.struct(*key)).alias("_last"))
    edge_keys = edges.select("_pid", F.explode(F.array("_first", "_last")).alias("_key")).select("_pid", "_key.*")
    ends = edge_keys.groupBy(*key).agg(F.min("_pid").alias("_from"), F.max("_pid").alias("_to"))
    spanning = ends.where(F.col("_from") < F.col("_to")).select(*key).checkpoint(eager=True)
    return ranged, ranged.join(F.broadcast(spanning), key), width


def _prefix_sum_by_key(rows: DataFrame, key: list[str], order: list[str], weight: str) -> DataFrame:
    """Add ``_before``: the sum of ``weight`` over earlier rows (in ``order``) of the same key."""
    return _prefix_sum_in_tasks(rows, key, order, weight)[0]


def _prefix_sum_in_tasks(rows: DataFrame, key: list[str], order: list[str], weight: str) -> tuple[DataFrame, int]:
    """:func:`_prefix_sum_by_key` and the number of tasks that its rows need.

    Skew-proof like the winner scan: sums run inside each range of
    ``key + order``, and only keys that span a border need a carry-in.
    """
    from pyspark.sql.window import Window

    ranged, at_borders, width = _in_ranges(rows, key, order)
    pk = ["_pid", *key]
    earlier = Window.partitionBy(*key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = at_borders.groupBy(*pk).agg(F.sum(weight).alias("_psum")).select(*pk, F.sum("_psum").over(earlier).alias("_carry"))
    inside = F.sum(weight).over(Window.partitionBy(*pk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    summed = ranged.repartitionById(width, "_pid").join(F.broadcast(carry), pk, "left")
    before = F.coalesce("_carry", F.lit(0)) + F.coalesce(inside, F.lit(0))
    return summed.withColumn("_before", before).drop("_pid", "_carry"), width


def lookup_rank_intervals(intervals: DataFrame, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Move intervals and requests from time onto each station's axis of request times.

    For a station, ``rank(x)`` is the number of its requests strictly before
    time x. A request at t lies in ``[start, end)`` exactly when
    ``rank(start) <= rank(t) < rank(end)``, so intervals become
    ``[lo, hi)`` and requests ``q``; intervals that contain no request of
    their station (``lo == hi``) are dropped.
    """
    times = asked.groupBy("id", "t").agg(F.count("*").alias("_w"))
    endpoints = intervals.select("id", "date", "start", "tmax", F.posexplode(F.array("start", "end")).alias("side", "x"))
    # At equal times, endpoints sort before requests, so only requests strictly earlier are counted.
    rows = endpoints.select(
        "id", "x", F.lit(0).alias("kind"), F.lit(0).cast("bigint").alias("_w"), "date", "start", "tmax", "side"
    ).unionByName(
        times.select(
            "id",
            F.col("t").alias("x"),
            F.lit(1).alias("kind"),
            "_w",
            F.lit(None).cast("date").alias("date"),
            F.lit(None).cast("bigint").alias("start"),
            F.lit(None).cast("double").alias("tmax"),
            F.lit(None).cast("int").alias("side"),
        )
    )
    ranked, width = _prefix_sum_in_tasks(rows, ["id"], ["x", "kind"], "_w")
    # An interval has two endpoints and no more, so they are dealt out as they are, to as many tasks as they need.
    interval = ["id", "date", "start"]
    ends = ranked.where(F.col("kind") == 0).repartition(width, *interval).groupBy(*interval).agg(
        F.max(F.when(F.col("side") == 0, F.col("_before"))).alias("lo"),
        F.max(F.when(F.col("side") == 1, F.col("_before"))).alias("hi"),
        F.first("tmax").alias("tmax"),
    )
    spans = ends.where(F.col("lo") < F.col("hi")).select("id", "tmax", F.col("lo").alias("start"), F.col("hi").alias("end"))
    q = ranked.where(F.col("kind") == 1).select("id", F.col("x").alias("t"), F.col("_before").alias("q"))
    points = asked.repartition(width, "id", "t").join(q, ["id", "t"]).select("request_id", "id", F.col("q").alias("t"))
    return spans, points


def asof_station_max(lookups: DataFrame, stations: DataFrame, accepted: DataFrame) -> DataFrame:
    """Each request answered with its station's maximum as of the request time.

    ``accepted`` holds the accepted readings ``(id, date, tmax, seq,
    received_at)``, copies allowed (a copy never beats its original); only
    those received at or before ``asked_at`` count.
    """
    asked = lookups.where(has_station("station_id")).select(
        "request_id", F.col("station_id").alias("id"), _shifted("asked_at").alias("t")
    )
    spans, points = lookup_rank_intervals(validity_intervals(stations, accepted), asked)
    blocks = interval_blocks(spans)
    # Ranks count requests, so no block is longer than the number of requests.
    requests = lookups.count()
    highest = max(1, requests).bit_length() - 1
    # Each request meets a block of every level: many more rows than requests, so they need more tasks.
    width = _tasks_for(lookups.sparkSession, requests * (highest + 1))
    ancestors = points.select(
        "request_id", "id", F.explode(F.sequence(F.lit(0), F.lit(highest))).alias("k"), "t"
    ).withColumn("j", _shr(F.col("t"), F.col("k")))
    block = ["id", "k", "j"]
    met = ancestors.repartition(width, *block).join(blocks.repartition(width, *block), block)
    hits = met.groupBy("request_id").agg(F.max("block_max").alias("max_temp"))
    asked_for = _by_request(lookups.select("request_id", "station_id"), requests)
    return asked_for.join(_by_request(hits, requests), "request_id", "left")


def _by_request(rows: DataFrame, requests: int) -> DataFrame:
    """``rows``, at most one per request, dealt by ``request_id`` to as many tasks as the requests need."""
    return rows.repartition(_tasks_for(rows.sparkSession, requests), "request_id")


def stale_lookups(asof: DataFrame, lookups: DataFrame, served_summary: DataFrame) -> DataFrame:
    """Requests where a summary that is never rebuilt would serve a different maximum.

    ``asof`` holds each request's maximum as of its time; ``served_summary``
    is the per-station summary built once, before the feed was ingested.
    A difference (null-safe, NaN equal to NaN) is an answer a cache without
    invalidation would have got wrong.
    """
    asked = lookups.where(has_station("station_id")).select("request_id", "station_id")
    served = asked.join(
        served_summary.select(F.col("id").alias("station_id"), F.col("max_temp").alias("served_max")), "station_id", "left"
    )
    both = asof.select("request_id", F.col("max_temp").alias("asof_max")).join(
        _by_request(served.select("request_id", "station_id", "served_max"), lookups.count()), "request_id"
    )
    return both.where(~F.col("served_max").eqNullSafe(F.col("asof_max"))).select(
        "request_id", "station_id", "served_max", "asof_max"
    )


def outlier_days(stations: DataFrame, reach: float = 3.0) -> DataFrame:
    """Stored days whose tmax lies more than ``reach`` interquartile ranges outside its station's quartiles.

    A station's quartiles are the values at ranks ceil(n/4) and ceil(3n/4) of
    its n finite values, found exactly from running counts over partitions, so
    a station with very many days spans many tasks. Infinite values are listed
    where a station has finite ones; null and NaN never are.
    """
    finite = stations.where("tmax IS NOT NULL AND NOT isnan(tmax) AND abs(tmax) < double('Infinity')")
    counts = finite.groupBy("id", "tmax").agg(F.count("*").alias("days"))
    ranked = _prefix_sum_by_key(counts, ["id"], ["tmax"], "days").withColumn("upto", F.col("_before") + F.col("days"))
    sizes = counts.groupBy("id").agg(F.sum("days").alias("n"))
    reached = ranked.join(sizes, "id")
    quartiles = reached.groupBy("id").agg(
        F.min(F.when(F.col("upto") * 4 >= F.col("n"), F.col("tmax"))).alias("q1"),
        F.min(F.when(F.col("upto") * 4 >= F.col("n") * 3, F.col("tmax"))).alias("q3"),
    )
    span = (F.col("q3") - F.col("q1")) * F.lit(reach)
    outside = (F.col("tmax") < F.col("q1") - span) | (F.col("tmax") > F.col("q3") + span)
    days = stations.where("NOT isnan(tmax)").join(quartiles, "id")
    return days.where(outside).select("id", "date", "tmax", "q1", "q3")
