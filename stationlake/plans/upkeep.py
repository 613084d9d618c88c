"""Named jobs that keep a stored table right after its ingests, and forecast from it.

Each takes a session and a folder of tables like those of ``stationlake.plans.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators import climate, forecast, ml, repairs
from stationlake.operators import messages as message_ops
from stationlake.operators import readings as reading_ops
from stationlake.operators.latest import latest_per_day
from stationlake.plans.ingest import bound_readings
from stationlake.plans.jobs import _ingest, _merged, _store, _written
from stationlake.schemas import READINGS
from stationlake.session import work_dir
from stationlake.plans.process import process_stations
from stationlake.sources.store import write_grouped
from stationlake.sources.tables import read_messages, read_readings, read_stations, stream_table, table_path
from stationlake.sources.topic import TopicSink
from stationlake.streaming.ingest import StreamIngest, run_until_done, start_stream_ingest


def undo_delivery(
    spark: SparkSession, folder: str, since: str = "2025-02-01 00:00:00", until: str = "2025-02-02 00:00:00"
) -> DataFrame:
    """Station-days that readings received in a period (UTC) still hold, and what each held without them; also writes the repaired table."""
    root = work_dir(spark, "undo")
    at = lambda text: F.to_timestamp(F.lit(f"{text}+00:00"))
    faulty = (F.col("received_at") >= at(since)) & (F.col("received_at") < at(until))
    accepted = reading_ops.accepted_candidates(read_readings(spark, folder), with_received=True)
    revoked = _written(repairs.revoked_days(read_stations(spark, folder), accepted, faulty), f"{root}/repairs")
    write_grouped(repairs.with_revoked_days(_merged(spark, folder), revoked), f"{root}/stations")
    return revoked


def reconcile_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Station-days on which the feed and the topic disagree, as either write can fail alone; unusable messages are quarantined."""
    root = work_dir(spark, "reconcile")
    decoded = _written(message_ops.decode_messages(read_messages(spark, folder), "timestamp", named_numbers=True), f"{root}/decoded")
    message_ops.quarantined_messages(decoded).write.parquet(f"{root}/quarantine")
    topic = message_ops.latest_topic_state(message_ops.decoded_candidates(decoded))
    return repairs.disagreements(latest_per_day(reading_ops.accepted_candidates(read_readings(spark, folder))), topic)


def daily_ingest_runs(spark: SparkSession, folder: str, max_records: int | None = None, store: str | None = None) -> DataFrame:
    """What each run changes when the feed is ingested day by day; the table kept at ``store`` takes all of them."""
    table, root = _store(spark, folder, "daily", store)
    readings = bound_readings(read_readings(spark, folder), max_records)
    report = _written(repairs.daily_runs(table.read(), readings), work_dir(spark, "daily-report"))
    _ingest(spark, folder, "daily", max_records, store=root)
    return report


def station_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days each station still lacks after an ingest, telling silence from empty values."""
    return repairs.outages(_merged(spark, folder), read_readings(spark, folder))


def repair_station_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table after an ingest with misspelt ids moved to the station they mean; also lists the moves and the rows without a station."""
    root = work_dir(spark, "repair-ids")
    stored = _written(_merged(spark, folder), f"{root}/merged")
    spellings = _written(repairs.station_spellings(stored), f"{root}/spellings")
    moves = spellings.where("id <> station_id").select(F.col("id").alias("old_id"), F.col("station_id").alias("new_id"), F.col("rows").alias("days"))
    moves.write.parquet(f"{root}/corrections")
    stored.join(spellings.where("station_id IS NULL").select("id"), "id", "left_semi").write.parquet(f"{root}/quarantine")
    write_grouped(repairs.with_repaired_ids(stored, spellings), f"{root}/stations")
    return spark.read.schema(stored.schema).parquet(f"{root}/stations")


def sensor_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """The day from which each station's values shift against all others after an ingest, by how much, and how likely by chance."""
    return climate.sensor_breaks(_written(_merged(spark, folder), f"{work_dir(spark, 'breaks')}/merged"))


def comparable_station_means(spark: SparkSession, folder: str) -> DataFrame:
    """Station means after an ingest that can be compared although stations miss different days."""
    return climate.comparable_station_means(_written(climate.station_histories(_merged(spark, folder)), f"{work_dir(spark, 'means')}/histories"))


def next_day_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out days forecast from the day before by a depth-10 tree.

    Also writes the tree, a forecast of each station's coming day, and the test error at every
    depth of the sweep beside that of expecting no change.
    """
    root = work_dir(spark, "forecast")
    stations = read_stations(spark, folder)
    split = ml.split_examples(ml.assemble(forecast.day_pairs(stations), forecast.PREVIOUS))
    columns = ["id", "date", "tmax", *forecast.PREVIOUS]
    try:
        sweep = ml.depth_sweep(split)
        unchanged = ml.rmse(split.test, prediction="previous_tmax").first()["rmse"]
        errors = sweep.metrics_frame(spark).withColumn("unchanged_rmse", F.lit(unchanged).cast("double"))
        errors.coalesce(1).write.parquet(f"{root}/metrics")
        if ml.SAVED_DEPTH not in sweep.models:
            return split.test.select(*columns, F.lit(None).cast("double").alias("prediction")).where("false")
        model = sweep.models[ml.SAVED_DEPTH]
        ml.save_model(model, f"{root}/models/forecast_{ml.SAVED_DEPTH}")
        coming = model.transform(ml.assemble(forecast.coming_days(stations), forecast.PREVIOUS))
        coming.select("id", "date", "prediction").write.parquet(f"{root}/forecast")
        return _written(model.transform(split.test).select(*columns, "prediction"), f"{root}/scored")
    finally:
        split.release()


def ingest_continuously(
    spark: SparkSession, folder: str, max_records: int | None = None, store: str | None = None, keep_running: bool = False
) -> DataFrame:
    """Ingest readings as their files arrive, then process the stored table; returns its statistics.

    The run ends when all files are ingested or ``max_records`` readings are stored. With ``keep_running`` it waits
    for more files until it is interrupted. With ``store``, a later run goes on where this one ended.
    """
    table, root = _store(spark, folder, "continuous", store)
    ingest = StreamIngest(spark, table, f"{root}/stream", sink=TopicSink(path=f"{root}/topic"), max_records=max_records)
    # A pattern also finds a table that is one file.
    feed = stream_table(spark, table_path(folder, "readings")[:-1] + "[t]", READINGS)
    query = start_stream_ingest(feed, ingest, f"{root}/stream/checkpoint", {"processingTime": "10 seconds"} if keep_running else None)
    try:
        run_until_done(query, ingest)
    except KeyboardInterrupt:
        query.stop()
    return process_stations(spark, table.compact(), f"{root}/models/dt_model_10", f"{root}/metrics").stats
