"""Ordered scans are cut by their number of rows, so that a task's memory does not grow with the table."""

from __future__ import annotations

import datetime as dt

from stationlake.operators import lookups

DAY = dt.date(2025, 1, 1)
ROWS = 600


def _arrivals(spark):
    """One station-day with a reading each minute, each newer than the last."""
    start = dt.datetime(2025, 1, 1)
    rows = [("S1", DAY, float(i), i, start + dt.timedelta(minutes=i)) for i in range(ROWS)]
    return spark.createDataFrame(rows, "id string, date date, tmax double, seq bigint, received_at timestamp")


def test_one_busy_day_spans_as_many_tasks_as_its_rows_need(spark, monkeypatch):
    monkeypatch.setattr(lookups, "ROWS_PER_TASK", 20, raising=False)
    stored = spark.createDataFrame([("S1", DAY, -1.0, None)], "id string, date date, tmax double, seq bigint")
    spans = lookups.validity_intervals(stored, _arrivals(spark)).withColumn("task", lookups.F.spark_partition_id()).collect()
    assert len({r["task"] for r in spans}) > 8
    spans.sort(key=lambda r: r["start"])
    assert [r["tmax"] for r in spans] == [-1.0, *map(float, range(ROWS))]
    assert all(a["end"] == b["start"] for a, b in zip(spans, spans[1:]))


def test_running_sums_go_on_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(lookups, "ROWS_PER_TASK", 20, raising=False)
    summed = lookups._prefix_sum_by_key(_arrivals(spark), ["id"], ["seq"], "seq")
    rows = summed.withColumn("task", lookups.F.spark_partition_id()).collect()
    assert len({r["task"] for r in rows}) > 8
    assert all(r["_before"] == r["seq"] * (r["seq"] - 1) // 2 for r in rows) and len(rows) == ROWS


def test_answers_to_requests_take_as_many_tasks_as_their_rows_need(spark, monkeypatch):
    """A request half a minute after each reading: each finds that reading, where the old summary has the stored value."""
    monkeypatch.setattr(lookups, "ROWS_PER_TASK", 20, raising=False)
    stored = spark.createDataFrame([("S1", DAY, -1.0, None)], "id string, date date, tmax double, seq bigint")
    start = dt.datetime(2025, 1, 1, 0, 0, 30)
    requests = [(i, "S1", start + dt.timedelta(minutes=i)) for i in range(ROWS)]
    asked = spark.createDataFrame(requests, "request_id bigint, station_id string, asked_at timestamp")

    times = asked.select("request_id", lookups.F.col("station_id").alias("id"), lookups._shifted("asked_at").alias("t"))
    for moved in lookups.lookup_rank_intervals(lookups.validity_intervals(stored, _arrivals(spark)), times):
        assert moved.select(lookups.F.spark_partition_id()).distinct().count() > 8

    asof = lookups.asof_station_max(asked, stored, _arrivals(spark))
    stale = lookups.stale_lookups(asof, asked, lookups.station_max_summary(stored))
    rows = stale.withColumn("task", lookups.F.spark_partition_id()).collect()
    assert len({r["task"] for r in rows}) > 8
    assert sorted((r["request_id"], r["served_max"], r["asof_max"]) for r in rows) == [(i, -1.0, float(i)) for i in range(ROWS)]
