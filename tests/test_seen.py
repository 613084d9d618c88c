"""The compact record of handled readings, and decoding of messages with surplus fields."""

from __future__ import annotations

from pyspark.sql import functions as F

from stationlake.operators.messages import decode_messages
from stationlake.schemas import READINGS
from stationlake.sources.store import StationStore
from stationlake.streaming.ingest import StreamIngest, run_until_done, start_stream_ingest
from stationlake.streaming.seen import SeenReadings


def numbers(df) -> list[int]:
    return sorted(r["seq"] for r in df.select("seq").collect())


def test_each_reading_is_new_once(spark, tmp_path):
    seen = SeenReadings(spark, str(tmp_path / "seen"), gather_every=2)
    batches = [[1, 2, 32768, 32769, 0, -5], [2, 3, 70000], [1, 3, 4, -5], [70000, 9], [0, 10**15, 32768], [10**15, 11]]
    done: set[int] = set()
    for i, batch in enumerate(batches):
        rows = spark.createDataFrame([(s,) for s in batch], "seq long")
        fresh = seen.unseen(rows, i)
        want = sorted(set(batch) - done)
        assert numbers(fresh) == want
        seen.add(fresh, i)
        assert numbers(seen.unseen(rows, i)) == want  # a replay finds what the batch found before
        seen.add(seen.unseen(rows, i), i)
        done |= set(batch)
    assert numbers(seen.before(99)) == sorted(done)
    again = SeenReadings(spark, str(tmp_path / "seen"), gather_every=2)
    assert numbers(again.unseen(spark.createDataFrame([(11,), (12,)], "seq long"), 6)) == [12]


def test_a_dense_feed_takes_little_room(spark, tmp_path):
    seen = SeenReadings(spark, str(tmp_path / "seen"))
    seen.add(spark.range(1, 1_000_001).withColumnRenamed("id", "seq").repartition(5), 0)
    assert seen.before(1).distinct().count() == 1_000_000
    assert sum(f.stat().st_size for f in (tmp_path / "seen").rglob("*.parquet")) < 1_000_000 / 8


def test_copies_across_restarts_count_once(spark, tmp_path):
    feed, root = str(tmp_path / "feed"), str(tmp_path / "run")
    store = StationStore(spark, f"{root}/store", namespace="seen_test")
    store.setup()
    rows = [(i, "S1", f"2025-01-{i % 28 + 1:02d}" if i % 5 else "bad", float(i), None) for i in range(60)]
    for part in (rows[:30], rows[10:45] + rows[10:12], rows[:60]):
        spark.createDataFrame(part, READINGS).write.mode("append").parquet(feed)
        ingest = StreamIngest(spark, store, root)
        run_until_done(start_stream_ingest(spark.readStream.schema(READINGS).parquet(feed), ingest, f"{root}/checkpoint"), ingest)
    totals = ingest.counts().agg(F.sum("received"), F.sum("accepted")).first()
    assert tuple(totals) == (60, 48)
    assert ingest.quarantine().count() == 12
    assert {r["date"].day: r["tmax"] for r in store.read().collect()} == {i % 28 + 1: float(i) for i in range(60) if i % 5}


def test_surplus_fields_are_ignored(spark):
    report = '{"date":"2025-01-05","degrees":1.5,"station_id":"S1","unit":%s}'
    surplus = ['"C"', '{"a":1,"a":2}', '[{"a":1,"a":2}]', "null"]
    rows = [(None, (report % s).encode(), 0, i) for i, s in enumerate(surplus)]
    rows.append((None, b'{"date":null,"degrees":1.5}', 0, 9))
    decoded = decode_messages(spark.createDataFrame(rows, "key binary, value binary, partition int, offset long"))
    assert [r["status"] for r in decoded.orderBy("offset").collect()] == ["ok"] * 4 + ["missing_field"]
