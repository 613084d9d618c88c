"""Repairs of the stored table, reconciliation, forecasts and the continuous run."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from oracle import duck, duck_rows, spark_rows
from stationlake.__main__ import main
from stationlake.functions.split import in_test
from stationlake.operators import forecast, ml, readings, repairs
from stationlake.operators.latest import merge_latest
from stationlake.plans import expected_sql as sql
from stationlake.plans import jobs, upkeep
from stationlake.schemas import STATIONS
from stationlake.sources.store import StationStore
from stationlake.sources.tables import read_messages, read_readings, read_stations

CASES = [
    (upkeep.undo_delivery, sql.UNDO_DELIVERY_SQL),
    (upkeep.daily_ingest_runs, sql.DAILY_INGEST_RUNS_SQL),
    (upkeep.station_outages, sql.STATION_OUTAGES_SQL),
    (upkeep.repair_station_ids, sql.REPAIR_STATION_IDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, job, statement, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert spark_rows(job(spark, folder)) == duck_rows(duck(folder), statement)


def test_undoing_a_delivery_equals_never_ingesting_it(spark, sf_mid):
    stored = read_stations(spark, sf_mid)
    accepted = readings.accepted_candidates(read_readings(spark, sf_mid), with_received=True)
    faulty = F.to_date("received_at").between(dt.date(2025, 3, 1), dt.date(2025, 3, 9))
    revoked = repairs.revoked_days(stored, accepted, faulty)
    assert {r["action"] for r in revoked.select("action").distinct().collect()} == {"restore", "remove"}
    repaired = repairs.with_revoked_days(merge_latest(stored, accepted), revoked)
    assert spark_rows(repaired) == spark_rows(merge_latest(stored, accepted.where(~faulty)))


def test_repairing_ids_twice_changes_nothing(spark):
    day = dt.date(2025, 1, 5)
    rows = [("S1", day, 1.0, 0.0, 5), ("S1", dt.date(2025, 1, 6), 2.0, 0.0, 6), (" s1", day, 3.0, 0.0, 9), ("Ｓ1\t", day, 4.0, 0.0, None),
            ("s2", day, None, None, 1), ("S2", day, 7.0, 0.0, 1), (" \n", day, 8.0, 0.0, 2)]
    stored = spark.createDataFrame(rows, STATIONS)
    once = repairs.with_repaired_ids(stored, repairs.station_spellings(stored))
    assert spark_rows(once) == spark_rows(spark.createDataFrame(
        [("S1", day, 3.0, 0.0, 9), ("S1", dt.date(2025, 1, 6), 2.0, 0.0, 6), ("S2", day, 7.0, 0.0, 1)], STATIONS))
    assert spark_rows(repairs.with_repaired_ids(once, repairs.station_spellings(once))) == spark_rows(once)


def topic_by_hand(messages) -> dict[tuple[str, dt.date], float]:
    """The latest usable reading of each station-day, decoded with Python's json."""
    best = {}
    for m in messages:
        try:
            report = json.loads(bytes(m["value"]).decode())
            station, date, degrees = report["station_id"], report["date"], report["degrees"]
            degrees = float(degrees) if degrees in ("NaN", "Infinity", "-Infinity") or type(degrees) in (int, float) else None
            day = dt.date.fromisoformat(date) if len(date) == 10 and date[4] == "-" else None
        except (TypeError, ValueError, KeyError):
            continue
        if station and day and degrees is not None:
            best.setdefault((station, day), []).append(((m["timestamp"], m["partition"], m["offset"]), degrees))
    return {key: max(found, key=lambda f: f[0])[1] + 0.0 for key, found in best.items()}  # -0.0 is 0.0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reconciliation_by_hand(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    topic = topic_by_hand(read_messages(spark, folder).collect())
    feed = {(r["id"], r["date"]): r["tmax"] for r in jobs.latest_per_day(spark, folder).collect()}
    want = set()
    for key in topic.keys() | feed.keys():
        a, b = feed.get(key), topic.get(key)
        same = a == b or (a is not None and b is not None and math.isnan(a) and math.isnan(b))
        if not same:
            want.add((*key, "not_published" if b is None else "not_in_feed" if a is None else "differs", str(a), str(b)))
    assert {(*r[:3], str(r[3]), str(r[4])) for r in upkeep.reconcile_topic(spark, folder).collect()} == want


def test_named_numbers_agree(spark):
    day = dt.date(2025, 1, 5)
    side = lambda *rows: spark.createDataFrame([(i, day, t) for i, t in rows], "id string, date date, tmax double")
    found = repairs.disagreements(side(("a", math.nan), ("b", 1.0), ("c", 2.0)), side(("a", math.nan), ("b", 1.5), ("d", 2.0)))
    assert sorted((r["id"], r["status"]) for r in found.collect()) == [("b", "differs"), ("c", "not_published"), ("d", "not_in_feed")]


def test_forecast_uses_only_the_day_before(spark, sf_mid):
    stored = {(r["id"], r["date"]): r for r in read_stations(spark, sf_mid).collect()}
    usable = lambda v: v is not None and math.isfinite(v)
    want = {}
    for (station, day), r in stored.items():
        before = stored.get((station, day - dt.timedelta(1)))
        if before and usable(r["tmax"]) and usable(before["tmax"]) and usable(before["tmin"]):
            want[station, day] = (r["tmax"], before["tmax"], before["tmin"])
    pairs = forecast.day_pairs(read_stations(spark, sf_mid)).withColumn("test", in_test()).collect()
    assert {(r["id"], r["date"]): tuple(r)[2:5] for r in pairs} == want
    labels = [r["tmax"] for r in pairs if not r["test"]]
    scored = upkeep.next_day_forecast(spark, sf_mid).collect()
    assert {(r["id"], r["date"]) for r in scored} == {(r["id"], r["date"]) for r in pairs if r["test"]}
    assert all(min(labels) <= r["prediction"] <= max(labels) for r in scored)
    assert len({r["prediction"] for r in scored}) <= 1024
    by_features = {}
    assert all(by_features.setdefault(r[3:5], r["prediction"]) == r["prediction"] for r in scored)


def test_coming_days(spark):
    rows = [("a", dt.date(2025, 1, 5), 1.0, 0.0, 1), ("a", dt.date(2025, 1, 9), 2.0, 1.0, 2), ("b", dt.date(2025, 1, 5), None, 0.0, 1)]
    found = forecast.coming_days(spark.createDataFrame(rows, STATIONS)).collect()
    assert [tuple(r) for r in found] == [("a", dt.date(2025, 1, 10), 2.0, 1.0)]
    empty = ml.split_examples(ml.assemble(forecast.day_pairs(spark.createDataFrame([], STATIONS)), forecast.PREVIOUS))
    assert (empty.train_rows, empty.test_rows) == (0, 0)


def test_continuous_run_from_the_command_line(spark, sf_small, tmp_path):
    store, out = str(tmp_path / "store"), str(tmp_path / "stats")
    run = lambda *more: main(["ingest_continuously", "--tables", sf_small, "--store", store, "--output", out, *more])
    assert run() == 0 and run() == 0  # the second run finds nothing new
    assert spark_rows(StationStore(spark, store).read()) == duck_rows(duck(sf_small), sql.MERGED_STATIONS_SQL)
    assert spark_rows(spark.read.parquet(out)) == duck_rows(duck(sf_small), sql.MERGED_STATION_STATS_SQL)


def test_bounded_ingest_and_processing_into_a_lasting_table(spark, sf_small, tmp_path):
    store, out = str(tmp_path / "store"), str(tmp_path / "stats")
    assert main(["ingest_and_process", "--tables", sf_small, "--store", store, "--max-records", "50", "--output", out]) == 0
    kept = StationStore(spark, store)
    assert kept.pending_batches() == 1  # a small ingest leaves the snapshot as it is
    assert spark.read.parquet(out).count() == kept.read().select("id").distinct().count()
