"""A ten-row feed whose stored table, statistics and maxima are known by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from stationlake.operators import latest, readings, stats
from stationlake.operators.lookups import StationMaxCache
from stationlake.plans.ingest import Quarantine, bound_readings, ingest_readings
from stationlake.schemas import READINGS, STATIONS
from stationlake.sources.store import StationStore
from stationlake.sources.topic import TopicSink

T0 = dt.datetime(2024, 1, 3, 12, 0, 0)

# Made-up readings for the test: overwrites, a late date, and three unstorable rows.
GOLDEN = [
    (1, "ST1", "2024-01-01", 30.0),
    (2, "ST1", "2024-01-01", 10.0),
    (3, "ST1", "2024-01-02", 20.0),
    (4, "ST2", "2024-01-02", -10.0),
    (5, "ST2", "2024-01-01", -4.0),
    (6, "ST3", "2024-01-01", 0.0),
    (7, "ST3", "2024-01-01", None),
    (8, "ST4", "2024-13-01", 5.0),
    (9, None, "2024-01-01", 5.0),
    (10, "ST1", "2024-01-02", 12.0),
]

EXPECTED_TABLE = {
    ("ST1", dt.date(2024, 1, 1)): (10.0, 5.0),
    ("ST1", dt.date(2024, 1, 2)): (12.0, 7.0),
    ("ST2", dt.date(2024, 1, 1)): (-4.0, -9.0),
    ("ST2", dt.date(2024, 1, 2)): (-10.0, -15.0),
    ("ST3", dt.date(2024, 1, 1)): (0.0, -5.0),
}


@pytest.fixture(scope="module")
def feed(spark):
    rows = [(s, st, d, deg, T0 + dt.timedelta(minutes=s)) for s, st, d, deg in GOLDEN]
    # a redelivered copy of reading 2
    rows.append(rows[1])
    return spark.createDataFrame(rows, READINGS)


def _table(df):
    return {(r["id"], r["date"]): (r["tmax"], r["tmin"]) for r in df.collect()}


def test_latest_per_day_keeps_last_arrival(feed):
    table = latest.latest_per_day(readings.accepted_candidates(feed))
    assert _table(table) == EXPECTED_TABLE


def test_accepted_and_rejected_partition_the_feed(feed):
    acc = readings.accepted_readings(feed)
    rej = readings.rejected_readings(feed)
    assert acc.count() == 7
    reasons = {r["seq"]: r["reason"] for r in rej.collect()}
    assert reasons == {7: "no_degrees", 8: "bad_date", 9: "no_station"}
    counts = readings.ingest_count(feed).collect()[0]
    assert (counts["received"], counts["accepted"], counts["rejected"]) == (10, 7, 3)


def test_statistics_in_order(feed):
    table = latest.latest_per_day(readings.accepted_candidates(feed))
    got = [tuple(r) for r in stats.station_stats(table).collect()]
    assert got == [("ST1", 2, 11.0, 12.0), ("ST2", 2, -7.0, -4.0), ("ST3", 1, 0.0, 0.0)]


def test_station_max_and_unknown_station(feed):
    table = latest.latest_per_day(readings.accepted_candidates(feed))
    assert stats.station_max(table, "ST1").collect()[0]["max_temp"] == 12.0
    assert stats.station_max(table, "ST3").collect()[0]["max_temp"] == 0.0
    assert stats.station_max(table, "StationA").collect() == [(None,)]
    assert stats.station_max(table, "").collect() == [(None,)]


def test_bounded_ingest_of_three(feed):
    bounded = bound_readings(feed, 3)
    table = latest.latest_per_day(readings.accepted_candidates(bounded))
    assert table.count() == 2
    assert stats.station_max(table, "ST1").collect()[0]["max_temp"] == 20.0


def test_store_ingest_replay_and_lookup_cache(spark, feed, tmp_path):
    store = StationStore(spark, str(tmp_path / "store"), namespace="golden_ns")
    store.setup()
    store.setup()  # safe to repeat
    sink = TopicSink(path=str(tmp_path / "topic"))
    quarantine = Quarantine(spark, str(tmp_path / "quarantine"))
    first = ingest_readings(feed, store, sink, quarantine)
    assert _table(first.table) == EXPECTED_TABLE
    assert first.accepted == 7
    second = ingest_readings(feed, store, sink, quarantine)
    assert _table(second.table) == EXPECTED_TABLE
    assert quarantine.read().count() == 3
    assert sink.read_back(spark).count() == 20

    cache = StationMaxCache(store.snapshot())
    v1 = cache.lookup("ST1").collect()[0]["max_temp"]
    assert not cache.was_cached
    v2 = cache.lookup("ST1").collect()[0]["max_temp"]
    assert cache.was_cached and v1 == v2 == 12.0


def test_incomplete_and_empty_tables(spark):
    # Stored tables written directly: some null temperatures, all null, empty.
    some = spark.createDataFrame(
        [("A", dt.date(2024, 1, 1), None, None, None), ("A", dt.date(2024, 1, 2), 3.0, -2.0, 5)], STATIONS
    )
    out = stats.station_stats(some).collect()[0]
    assert (out["record_count"], out["avg_temp"], out["max_temp"]) == (2, 3.0, 3.0)
    only_null = spark.createDataFrame([("B", dt.date(2024, 1, 1), None, None, None)], STATIONS)
    out = stats.station_stats(only_null).collect()[0]
    assert (out["record_count"], out["avg_temp"], out["max_temp"]) == (1, None, None)
    empty = spark.createDataFrame([], STATIONS)
    assert stats.station_stats(empty).count() == 0
    guard = stats.stations_row_count(empty).collect()[0]
    assert guard["is_empty"] and guard["complete_rows"] == 0


def test_bound_above_the_accepted_count_drops_nothing(spark, feed):
    last = feed.agg({"seq": "max"}).first()[0]
    late = feed.limit(1).selectExpr(f"{last} + 1L AS seq", "CAST(NULL AS STRING) AS station_id", "date", "degrees", "received_at")
    longer = feed.unionByName(late)  # the feed now ends in a rejected reading
    assert bound_readings(longer, 100).count() == longer.count()


def test_ingest_without_compaction_reads_the_same_state(spark, feed, tmp_path):
    store = StationStore(spark, str(tmp_path / "store"), namespace="golden_pending")
    store.setup()
    result = ingest_readings(feed, store, compact=False, batch_id="b1")
    assert _table(result.table) == EXPECTED_TABLE
    assert store.snapshot().count() == 0
    assert _table(store.compact()) == EXPECTED_TABLE


def test_random_split_option_covers_complete_rows(spark, sf_small):
    from stationlake.operators import ml
    from stationlake.sources.tables import read_stations

    stations = read_stations(spark, sf_small)
    split = ml.prepare_split(stations, method="random")
    try:
        assert split.train_rows + split.test_rows == ml.complete_rows(stations).count()
        assert split.test_rows > 0 and split.train_rows > 0
    finally:
        split.release()


def test_ingest_reports_progress(spark, sf_small, tmp_path):
    from stationlake.sources.tables import read_readings, table_path

    store = StationStore(spark, str(tmp_path / "store"), namespace="golden_progress")
    store.setup(location=table_path(sf_small, "stations"))
    result = ingest_readings(read_readings(spark, sf_small), store)
    marks = [r["stored"] for r in result.progress().orderBy("stored").collect()]
    assert marks == list(range(100, result.accepted + 1, 100))


def test_dedupe_keeps_values_exactly(spark):
    import math

    # Made-up readings for the test: a redelivered -0.0 reading and a NaN one.
    rows = [
        (1, "ST1", "2024-01-01", -0.0, T0),
        (1, "ST1", "2024-01-01", -0.0, T0),
        (2, "ST1", "2024-01-02", float("nan"), T0),
        (2, "ST1", "2024-01-02", float("nan"), T0),
    ]
    df = spark.createDataFrame(rows, READINGS)
    typed = {r["seq"]: r["degrees"] for r in readings.typed_readings(df).collect()}
    assert len(typed) == 2
    assert typed[1] == 0.0 and math.copysign(1.0, typed[1]) == -1.0
    assert math.isnan(typed[2])
    from stationlake.operators.messages import encode_messages

    values = {r["seq"]: bytes(r["value"]) for r in encode_messages(df).collect()}
    assert b'"degrees":-0.0' in values[1]


def test_processing_guards_empty_and_incomplete_tables(spark, tmp_path):
    import os

    from stationlake.plans.process import process_stations

    empty = spark.createDataFrame([], STATIONS)
    out = process_stations(spark, empty, str(tmp_path / "m1"), str(tmp_path / "x1"))
    assert out.stats.count() == 0 and out.metrics.count() == 0 and out.sweep is None
    assert not os.path.exists(tmp_path / "m1")
    # A made-up stored table whose rows all miss a daily value.
    incomplete = spark.createDataFrame(
        [("A", dt.date(2024, 1, 1), None, 1.0, None), ("A", dt.date(2024, 1, 2), 2.0, None, 3)], STATIONS
    )
    out = process_stations(spark, incomplete, str(tmp_path / "m2"), str(tmp_path / "x2"))
    assert [tuple(r) for r in out.stats.collect()] == [("A", 2, 2.0, 2.0)]
    assert out.metrics.count() == 0 and not os.path.exists(tmp_path / "m2")


@pytest.mark.parametrize("station", [None, "", " ST1", "st1"])
def test_single_station_jobs_match_exact_text_only(feed, station):
    table = latest.latest_per_day(readings.accepted_candidates(feed))
    assert stats.station_max(table, station).collect() == [(None,)]
    assert stats.station_series(table, station).count() == 0


def test_station_series_is_oldest_first(feed):
    table = latest.latest_per_day(readings.accepted_candidates(feed))
    days = [r["date"] for r in stats.station_series(table, "ST1").collect()]
    assert days == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
