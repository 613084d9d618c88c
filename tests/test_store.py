"""The stored table outlasts the session, and no batch is lost."""

from __future__ import annotations

import datetime as dt
import subprocess
import sys

import pytest

from oracle import duck, spark_rows
from stationlake.operators import latest, lookups, messages
from stationlake.plans import jobs
from stationlake.schemas import LOOKUPS, MESSAGES, STATIONS
from stationlake.sources.store import StationStore
from stationlake.sources.topic import TopicSink

DAY = dt.date(2025, 1, 1)


def _rows(spark, *values):
    return spark.createDataFrame([(i, DAY, t, t - 5.0, seq) for i, t, seq in values], STATIONS)


def test_another_process_sees_the_rows(spark, tmp_path):
    root = str(tmp_path / "store")
    store = StationStore(spark, root, namespace="lasting")
    store.setup()
    store.upsert(_rows(spark, ("a", 1.0, 1)))
    store.append_batch(_rows(spark, ("b", 2.0, 2)), "later")
    code = (
        "from stationlake.session import build_session; from stationlake.sources.store import StationStore\n"
        f"s = StationStore(build_session('local[1]'), {root!r}); s.setup()\n"
        "print('rows', s.read().count(), s.spark.table(s.name).count())"
    )
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout
    assert "rows 2 1" in out


def test_batch_appended_during_compaction_survives(spark, tmp_path, monkeypatch):
    store = StationStore(spark, str(tmp_path / "store"), namespace="busy")
    store.setup()
    store.append_batch(_rows(spark, ("a", 1.0, 1)), "first")
    publish = store._publish

    def late(*args):
        store.append_batch(_rows(spark, ("b", 2.0, 2)), "second")
        publish(*args)

    monkeypatch.setattr(store, "_publish", late)
    assert [r["id"] for r in store.compact().collect()] == ["a"]
    monkeypatch.undo()
    assert sorted(r["id"] for r in store.read().collect()) == ["a", "b"]
    assert store.compact().count() == 2
    assert store.pending().count() == 0


def test_missing_store_is_an_error(spark, sf_small, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.station_stats(spark, sf_small, store=str(tmp_path / "none"))


def test_topic_log_keeps_seq_order(spark, tmp_path):
    sink = TopicSink(path=str(tmp_path / "topic"), partitions=2)
    feed = spark.range(5000, numPartitions=8).selectExpr("id AS seq", "CAST('hot' AS BINARY) AS key", "CAST(STRING(id) AS BINARY) AS value")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sink.publish(feed)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = spark.read.parquet(sink.path).selectExpr("_metadata.file_name AS f", "seq").groupBy("f").agg({"seq": "min"}).orderBy("f")
    firsts = [r[1] for r in files.collect()]
    assert len(firsts) > 1 and firsts == sorted(firsts)


def test_every_message_is_stored_or_quarantined(spark):
    good = b'{"date":"2025-01-01","degrees":1.5,"station_id":"a"}'
    values = [good, good + b" x", good + b"]", good.replace(b'"', b"'"), good.replace(b"2025-01-01", b"soon"), None, b"[]"]
    now = dt.datetime(2025, 1, 1)
    table = spark.createDataFrame([(b"a", v, "t", 0, i, now, 0) for i, v in enumerate(values)], MESSAGES)
    bad = messages.quarantined_messages(messages.decode_messages(table)).orderBy("offset").collect()
    assert messages.topic_candidates(table).count() == 1
    assert [r["status"] for r in bad] == ["bad_json", "bad_json", "bad_json", "bad_date", "null_value", "bad_json"]


def test_daily_extremes_and_lag(spark, sf_mid):
    con = duck(sf_mid)
    valid = """(SELECT DISTINCT seq, station_id AS id, try_cast(date AS DATE) AS d, degrees, received_at FROM readings
        WHERE station_id <> '' AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(date AS DATE) IS NOT NULL
        AND degrees IS NOT NULL)"""
    want = con.execute(f"SELECT id, d, max(degrees), min(degrees) FROM {valid} GROUP BY ALL").fetchall()
    got = jobs.station_daily_extremes(spark, sf_mid)
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)[:4]) for r in got.collect())
    merged = spark_rows(jobs.ingest_readings_job(spark, sf_mid).select("id", "date", "tmax").join(got.select("id", "date"), ["id", "date"]))
    assert spark_rows(got.select("id", "date", "kept_tmax")) == merged
    lag = "floor(epoch(received_at))::BIGINT - epoch(d)::BIGINT"
    want = con.execute(f"SELECT id, count(*), min({lag}), max({lag}) FROM {valid} GROUP BY id").fetchall()
    rows = jobs.ingest_lag(spark, sf_mid).collect()
    assert sorted(want) == sorted((r["id"], r["readings"], r["min_seconds"], r["max_seconds"]) for r in rows)
    assert all(r["min_seconds"] <= r["median_seconds"] <= r["p95_seconds"] <= r["max_seconds"] for r in rows)


def test_stored_row_stays_on_equal_seq(spark):
    row = latest.daily_extremes(_rows(spark, ("a", 9.0, 4)), _rows(spark, ("a", 1.0, 4), ("a", 2.0, 3))).first()
    assert (row["highest"], row["lowest"], row["kept_tmax"]) == (2.0, 1.0, 9.0)


def test_outlier_days_by_hand(spark):
    values = [1.0, 2.0, 3.0, 4.0, 5.0, -9999.0, float("inf"), float("nan"), None]
    days = [("a", DAY + dt.timedelta(i), v, None, i) for i, v in enumerate(values)]
    found = lookups.outlier_days(spark.createDataFrame(days, STATIONS)).collect()
    assert sorted((r["tmax"], r["q1"], r["q3"]) for r in found) == [(-9999.0, 1.0, 4.0), (float("inf"), 1.0, 4.0)]


def test_rewritten_tables_are_read_anew(spark, tmp_path):
    """Maxima and trees follow the table when the same session sees it rewritten."""
    folder, stations = str(tmp_path), str(tmp_path / "stations.parquet")
    days = [DAY + dt.timedelta(days=n) for n in range(200)]
    request = spark.createDataFrame([(1, "a", dt.datetime(2026, 1, 1))], LOOKUPS)
    request.write.parquet(str(tmp_path / "lookups.parquet"))
    for value in (30.0, 10.0):
        rows = spark.createDataFrame([("a", d, value, value - 5.0, 1) for d in days], STATIONS)
        rows.write.mode("overwrite").parquet(stations)
        assert {r["max_temp"] for r in jobs.station_max_summary(spark, folder).collect()} == {value}
        assert {r["max_temp"] for r in jobs.station_lookup_batch(spark, folder).collect()} == {value}
        assert {r["max_temp"] for r in jobs.station_max(spark, folder, "a").collect()} == {value}
        assert {r["prediction"] for r in jobs.tree_predictions(spark, folder).collect()} == {value}
        scored = jobs.model_round_trip(spark, folder).select("prediction", "reloaded_prediction").distinct().collect()
        assert [tuple(r) for r in scored] == [(value, value)]


def test_topic_stream_holds_messages_decoded(spark, sf_small, tmp_path, monkeypatch):
    """Parsing is most of the work, so a micro-batch's messages are parsed once for all outputs."""
    from stationlake.sources.tables import read_messages
    from stationlake.streaming import topic

    held = []

    def quarantined(decoded, original=topic.quarantined_messages):
        held.append(decoded.storageLevel.useMemory)
        return original(decoded)

    monkeypatch.setattr(topic, "quarantined_messages", quarantined)
    topic.TopicIngest(spark, str(tmp_path)).process(read_messages(spark, sf_small), 0)
    assert held == [True]
