"""Jobs without a SQL statement, checked against brute force, round trips and laws."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stationlake.operators import latest, messages, ml, readings, stats
from stationlake.plans import jobs
from stationlake.schemas import MESSAGES, READINGS
from stationlake.sources.tables import read_readings, read_stations, table_path


def _python_decode(value: bytes | None):
    """Brute-force decoder with Python's json module (it accepts the NaN token)."""
    if value is None:
        return "null_value", None, None, None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "bad_json", None, None, None
    if not isinstance(obj, dict):
        return "bad_json", None, None, None
    if not all(k in obj for k in ("date", "degrees", "station_id")):
        return "missing_field", None, None, None
    d, g, s = obj["date"], obj["degrees"], obj["station_id"]
    number = isinstance(g, (int, float)) and not isinstance(g, bool)
    if not (isinstance(d, (str, type(None))) and isinstance(s, (str, type(None))) and (number or g is None)):
        return "bad_type", None, None, None
    return "ok", s, d, (float(g) if g is not None else None)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_python_json(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = {}
    for r in pq.read_table(table_path(folder, "messages")).to_pylist():
        expected[(r["partition"], r["offset"])] = _python_decode(r["value"])
    got = jobs.decode_messages(spark, folder).collect()
    assert len(got) == len(expected)
    for r in got:
        status, s, d, g = expected[(r["partition"], r["offset"])]
        assert r["status"] == status
        assert r["station_id"] == s and r["date"] == d and _same(r["degrees"], g)


def test_encode_round_trip(spark, sf_mid):
    enc = jobs.encode_messages(spark, sf_mid).collect()
    raw = {r["seq"]: r for r in pq.read_table(table_path(sf_mid, "readings")).to_pylist()}
    assert len(enc) == len(raw)
    for r in enc:
        src = raw[r["seq"]]
        key = None if r["key"] is None else bytes(r["key"]).decode("utf-8")
        assert key == src["station_id"]
        obj = json.loads(bytes(r["value"]).decode("utf-8"))
        assert list(obj) == ["date", "degrees", "station_id"]
        assert obj["date"] == src["date"] and obj["station_id"] == src["station_id"]
        if src["degrees"] is not None and math.isnan(src["degrees"]):
            assert obj["degrees"] == "NaN"
        else:
            assert obj["degrees"] == src["degrees"]


def test_publish_reads_back_every_reading(spark, sf_small):
    back = jobs.publish_messages(spark, sf_small)
    enc = jobs.encode_messages(spark, sf_small)
    assert back.count() == enc.count()
    assert back.exceptAll(enc.select("key", "value")).count() == 0


def test_key_mismatch_is_exact_text(spark, sf_mid):
    dec = {(r["partition"], r["offset"]): r for r in jobs.decode_messages(spark, sf_mid).collect()}
    got = {(r["partition"], r["offset"]) for r in jobs.key_mismatch_messages(spark, sf_mid).collect()}
    want = {k for k, r in dec.items() if r["status"] == "ok" and r["key_text"] != r["station_id"]}
    assert got == want


def test_topic_latest_per_day_by_brute_force(spark, sf_mid):
    best = {}
    for r in pq.read_table(table_path(sf_mid, "messages")).to_pylist():
        status, s, d, g = _python_decode(r["value"])
        if status != "ok" or not s or g is None or d is None:
            continue
        if len(d) != 10:
            continue
        try:
            import datetime as dt

            day = dt.date.fromisoformat(d)
        except ValueError:
            continue
        if not (d[4] == "-" and d[7] == "-" and d.replace("-", "").isdigit()):
            continue
        order = (r["timestamp"], r["partition"], r["offset"])
        if (s, day) not in best or order > best[(s, day)][0]:
            best[(s, day)] = (order, g)
    got = {(r["id"], r["date"]): r["tmax"] for r in jobs.latest_per_day_from_topic(spark, sf_mid).collect()}
    assert set(got) == set(best)
    for k, (_, g) in best.items():
        assert _same(got[k], g)


def test_merge_is_independent_of_cut_and_order(spark, sf_small):
    stored = read_stations(spark, sf_small)
    cand = readings.accepted_candidates(read_readings(spark, sf_small))
    from oracle import spark_rows

    whole = spark_rows(latest.merge_latest(stored, cand))
    parts = [cand.where(F.pmod("seq", F.lit(3)) == i) for i in (2, 0, 1)]
    step = stored
    for p in parts:
        step = latest.merge_latest(step, p)
    assert spark_rows(step) == whole
    assert spark_rows(latest.merge_latest(latest.merge_latest(stored, cand), cand)) == whole


def test_split_is_disjoint_complete_and_layout_free(spark, sf_mid):
    a = {tuple(r) for r in jobs.train_test_split(spark, sf_mid).collect()}
    b = {tuple(r) for r in ml.train_test_split(read_stations(spark, sf_mid).repartition(7)).collect()}
    assert a == b
    complete = jobs.complete_rows(spark, sf_mid).count()
    assert len({(i, d) for i, d, _ in a}) == complete == len(a)


def test_approximate_jobs_within_bounds(spark, sf_mid):
    est = jobs.approx_distinct_stations(spark, sf_mid).collect()[0]["stations"]
    exact = readings.accepted_readings(read_readings(spark, sf_mid)).select("id").distinct().count()
    assert abs(est - exact) <= 0.05 * exact
    values = {}
    for r in read_stations(spark, sf_mid).collect():
        if r["tmax"] is not None and not math.isnan(r["tmax"]):
            values.setdefault(r["id"], []).append(r["tmax"])
    med = {r["id"]: r["median_tmax"] for r in jobs.approx_tmax_median(spark, sf_mid).collect()}
    assert set(med) == set(values)
    for sid, vs in values.items():
        vs.sort()
        n = len(vs)
        target = math.ceil(n / 2)
        slack = math.ceil(0.01 * n)
        ranks = [i + 1 for i, v in enumerate(vs) if v == med[sid]]
        assert any(abs(rank - target) <= slack for rank in ranks)


def test_tree_laws(spark, sf_mid):
    pred = jobs.tree_predictions(spark, sf_mid).collect()
    split = ml.prepare_split(read_stations(spark, sf_mid))
    lo, hi = split.train.agg(F.min("tmax"), F.max("tmax")).collect()[0]
    test_rows = split.test_rows
    split.release()
    assert len(pred) == test_rows
    assert all(lo - 1e-9 <= r["prediction"] <= hi + 1e-9 for r in pred)
    assert len({r["prediction"] for r in pred}) <= 1024
    sweep = {r["depth"]: r["rmse"] for r in jobs.depth_sweep(spark, sf_mid).collect()}
    assert sorted(sweep) == [1, 5, 10, 15, 20]
    assert all(math.isfinite(v) and v >= 0 for v in sweep.values())
    sizes = jobs.tree_sizes(spark, sf_mid).collect()
    leaves = [r["leaves"] for r in sorted(sizes, key=lambda r: r["depth"])]
    assert leaves == sorted(leaves)
    for r in sizes:
        assert r["tree_depth"] <= r["depth"]
        assert r["tree_depth"] + 1 <= r["leaves"] <= 2 ** r["tree_depth"]


def test_model_round_trip_and_scoring(spark, sf_mid):
    rows = jobs.model_round_trip(spark, sf_mid).collect()
    assert rows and all(r["prediction"] == r["reloaded_prediction"] for r in rows)
    scored = {(r["id"], r["date"]): r["prediction"] for r in jobs.score_stations(spark, sf_mid).collect()}
    assert len(scored) == jobs.complete_rows(spark, sf_mid).count()
    for r in rows:
        assert scored[(r["id"], r["date"])] == r["prediction"]


def test_stream_ingest_equals_batch_after_restart(spark, sf_small, tmp_path):
    from stationlake.sources.store import StationStore
    from stationlake.sources.tables import stream_table
    from stationlake.sources.topic import TopicSink
    from stationlake.streaming.ingest import StreamIngest, run_until_done, start_stream_ingest

    feed = str(tmp_path / "feed")
    src = read_readings(spark, sf_small)
    # The feed arrives as three files: each a slice of the table by seq.
    for i in range(3):
        src.where(F.pmod("seq", F.lit(3)) == i).coalesce(1).write.mode("append").parquet(feed)
    store = StationStore(spark, str(tmp_path / "store"), namespace="stream_law")
    store.setup(read_stations(spark, sf_small))
    stream = stream_table(spark, feed, READINGS, options={"maxFilesPerTrigger": "1"})
    ingest = StreamIngest(spark, store, str(tmp_path), sink=TopicSink(path=str(tmp_path / "topic")))
    cp = str(tmp_path / "cp")
    q = start_stream_ingest(stream, ingest, cp)
    run_until_done(q, ingest)
    # restarting from the checkpoint finds nothing new and changes nothing
    q = start_stream_ingest(stream, ingest, cp)
    run_until_done(q, ingest)
    from oracle import spark_rows

    assert spark_rows(store.compact()) == spark_rows(jobs.ingest_readings_job(spark, sf_small))
    accepted = ingest.counts().agg(F.sum("accepted")).collect()[0][0]
    assert accepted == readings.ingest_count(src).collect()[0]["accepted"]
    assert spark_rows(ingest.quarantine()) == spark_rows(readings.rejected_readings(src))


def test_messages_schema_reads_the_topic(spark, sf_small):
    df = spark.read.schema(MESSAGES).parquet(table_path(sf_small, "messages"))
    assert df.count() == pq.read_metadata(table_path(sf_small, "messages")).num_rows
    assert stats.STATS_VIEW == "weather_data"


def test_asof_exact_when_days_span_many_partitions(spark, sf_mid):
    """With about a hundred rows per partition, many station-days straddle partition boundaries."""
    from oracle import duck, duck_rows, spark_rows

    from stationlake.plans import expected_sql

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "400")
    try:
        got = spark_rows(jobs.asof_station_max(spark, sf_mid))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == duck_rows(duck(sf_mid), expected_sql.ASOF_STATION_MAX_SQL)


def test_live_summary_follows_the_store(spark, sf_small, tmp_path):
    from stationlake.operators.latest import latest_per_day
    from stationlake.sources.store import StationStore
    from stationlake.streaming import views

    store = StationStore(spark, str(tmp_path / "store"), namespace="live")
    store.setup(location=table_path(sf_small, "stations"))
    live = views.LiveSummary(spark, store, str(tmp_path / "summary"), stats.station_max_summary, compact_every=2)
    cand = readings.accepted_candidates(read_readings(spark, sf_small))
    for batch_id in range(5):
        part = latest_per_day(cand.where(F.pmod("seq", F.lit(5)) == batch_id))
        store.append_batch(part, batch_id)
        live.update(part.select("id"), batch_id)
        got = {r["id"]: r["max_temp"] for r in live.current().collect()}
        want = {r["id"]: r["max_temp"] for r in stats.station_max_summary(store.read()).collect()}
        assert set(got) == set(want)
        assert all(_same(got[k], want[k]) for k in want)
    # the deltas were folded into a new base after batches 1 and 3
    assert live.base_batch == 3


def test_lookup_service_matches_batch_answers_across_compactions(spark, sf_mid, tmp_path):
    from stationlake.operators.lookups import StationMaxCache, answer_lookups
    from stationlake.sources.tables import read_lookups
    from stationlake.streaming.lookups import LookupService

    lookups = read_lookups(spark, sf_mid)
    summary = StationMaxCache(read_stations(spark, sf_mid)).summary()
    service = LookupService(spark, summary, str(tmp_path / "svc"), compact_every=2)
    edges = [0, 200, 400, 600, 800, 10**18]
    for batch_id in range(5):
        part = lookups.where((F.col("request_id") > edges[batch_id]) & (F.col("request_id") <= edges[batch_id + 1]))
        service.process(part, batch_id)
        if batch_id == 3:
            service.process(part, batch_id)  # a replayed batch
    from oracle import spark_rows

    assert spark_rows(service.answers()) == spark_rows(answer_lookups(lookups, summary))
    assert service.base_batch == 3


def test_maxima_follow_a_rewritten_table(spark, tmp_path):
    from stationlake.schemas import STATIONS

    for value in (30.0, 10.0):
        rows = spark.createDataFrame([("S1", dt.date(2025, 1, 1), value, 5.0, 1)], STATIONS)
        rows.write.mode("overwrite").parquet(str(tmp_path / "stations.parquet"))
        assert jobs.station_max_summary(spark, str(tmp_path)).first()["max_temp"] == value


def test_merge_in_order_moves_rows_once(spark, sf_small):
    from oracle import spark_rows

    from stationlake.operators.latest import latest_per_day, merge_in_order, merge_latest
    from stationlake.operators.readings import accepted_candidates
    from stationlake.sources.tables import read_readings, read_stations

    stored, incoming = read_stations(spark, sf_small), latest_per_day(accepted_candidates(read_readings(spark, sf_small)))
    incoming = incoming.checkpoint()
    merged = merge_in_order(stored, incoming)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert spark_rows(merged) == spark_rows(merge_latest(stored, incoming))
