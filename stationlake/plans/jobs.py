"""Named jobs over a folder of station tables.

Each job takes a session and a folder holding ``readings``, ``messages``,
``stations`` and ``lookups`` as ``<name>.parquet`` and returns a DataFrame.
Jobs that write (stored-table versions, topic logs, quarantines, models) do
so in a fresh folder under the session's checkpoint root. Given ``store``, a
folder that lasts, ingest jobs extend the table kept there (at first a copy of
the folder's ``stations`` by reference) and reading jobs use it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators import latest as latest_ops
from stationlake.operators import lookups as lookup_ops
from stationlake.operators import messages as message_ops
from stationlake.operators import ml
from stationlake.operators import readings as reading_ops
from stationlake.operators import stats as stats_ops
from stationlake.plans.ingest import Quarantine, bound_readings, ingest_readings
from stationlake.plans.process import process_stations
from stationlake.schemas import STATION_COLUMNS
from stationlake.session import work_dir
from stationlake.sources.store import StationStore
from stationlake.sources.tables import read_changed, read_lookups, read_messages, read_readings, read_stations, table_path
from stationlake.sources.topic import TopicSink

# Station asked for by the single-station jobs when none is given.
DEFAULT_STATION = "S00000001"
# Readings stored by a bounded ingest when no bound is given.
DEFAULT_BOUND = 1000
# Batches that may wait beside a lasting table before an ingest folds them in.
MERGED_WHEN_READ = 10


def _store(spark: SparkSession, folder: str, name: str, store: str | None = None) -> tuple[StationStore, str]:
    """The table kept at ``store``, or one of its own for this run; new tables adopt the folder's stations."""
    if store is not None:
        table = StationStore(spark, store)
    else:
        root = work_dir(spark, name)
        table = StationStore(spark, root, namespace="weather_" + root.rsplit("-", 1)[-1])
    table.setup(location=table_path(folder, "stations"))
    return table, table.root


def _stations(spark: SparkSession, folder: str, store: str | None) -> DataFrame:
    """The stored rows: of the table kept at ``store``, else the folder's stations."""
    return read_stations(spark, folder) if store is None else StationStore(spark, store).read()


def _written(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written at ``path`` and read back, so that several uses compute them once."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _merged(spark: SparkSession, folder: str) -> DataFrame:
    """Stations merged with the accepted readings, without writing anything."""
    incoming = reading_ops.accepted_candidates(read_readings(spark, folder))
    return latest_ops.merge_latest(read_stations(spark, folder), incoming)


# ---- readings -------------------------------------------------------------


def typed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct reading typed: station as id, date text as a date (null unless valid), tmax, tmin."""
    return reading_ops.typed_readings(read_readings(spark, folder))


def accepted_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct readings that can be stored, typed, with tmax and tmin derived."""
    return reading_ops.accepted_readings(read_readings(spark, folder))


def rejected_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: each distinct unstorable reading with the first reason it fails."""
    return reading_ops.rejected_readings(read_readings(spark, folder))


def rejection_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rejected readings and station texts per reason, for monitoring feed quality."""
    return reading_ops.rejection_report(read_readings(spark, folder))


def latest_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted readings reduced to the last arrival per station and day, without the stored table."""
    cand = reading_ops.accepted_candidates(read_readings(spark, folder))
    return latest_ops.latest_per_day(cand).select(*STATION_COLUMNS)


def ingest_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct readings received, accepted and rejected; sums over any cut of the feed agree."""
    return reading_ops.ingest_count(read_readings(spark, folder))


def ingest_progress(spark: SparkSession, folder: str) -> DataFrame:
    """The reading at which the stored count reaches each multiple of 100."""
    work_dir(spark, "progress")  # makes sure the checkpoint root exists
    return reading_ops.ingest_progress(read_readings(spark, folder))


def overwrite_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: accepted readings, distinct days, readings a later one overwrote, most on one day."""
    return reading_ops.overwrite_audit(read_readings(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, accepted readings dated before or after the UTC day they arrived."""
    return reading_ops.late_arrivals(read_readings(spark, folder))


def redelivered_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings the feed delivered more than once, with the number of copies."""
    return reading_ops.redelivered_readings(read_readings(spark, folder))


def station_daily_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and day the highest and lowest reading, next to the value the stored table keeps."""
    accepted = reading_ops.accepted_candidates(read_readings(spark, folder))
    return latest_ops.daily_extremes(read_stations(spark, folder), accepted)


def ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, how many seconds after the start of their day its readings arrive."""
    return reading_ops.ingest_lag(read_readings(spark, folder))


def outlier_days(spark: SparkSession, folder: str) -> DataFrame:
    """Stored days after an ingest that lie far outside their station's usual range, such as sentinel values."""
    return lookup_ops.outlier_days(_merged(spark, folder))


def approx_distinct_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate count of distinct accepted station texts, cheap enough for every batch."""
    return reading_ops.approx_distinct_stations(read_readings(spark, folder))


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct reading, valid or not, as a keyed message: UTF-8 station id and a JSON report."""
    return message_ops.encode_messages(read_readings(spark, folder))


def publish_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every distinct reading to the topic and read the topic back."""
    sink = TopicSink(path=work_dir(spark, "topic"))
    sink.publish(message_ops.encode_messages(read_readings(spark, folder)))
    return sink.read_back(spark).select("key", "value")


# ---- stored table ---------------------------------------------------------


def station_stats(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Per station: stored days, mean and maximum daily value, ordered by days then id."""
    return stats_ops.station_stats(_stations(spark, folder, store))


def station_stats_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The same statistics, asked as SQL text over the view weather_data."""
    return stats_ops.station_stats_sql(spark, read_stations(spark, folder))


def top_stations(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The ten stations with the most stored days, ranked, with their statistics."""
    return stats_ops.top_stations(_stations(spark, folder, store))


def stations_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Any ten rows of the stored table, for a quick look."""
    return stats_ops.stations_preview(read_stations(spark, folder))


def station_series(
    spark: SparkSession, folder: str, station_id: str | None = DEFAULT_STATION, store: str | None = None
) -> DataFrame:
    """One station's stored daily series, oldest day first."""
    return stats_ops.station_series(_stations(spark, folder, store), station_id)


def station_max(
    spark: SparkSession, folder: str, station_id: str | None = DEFAULT_STATION, store: str | None = None
) -> DataFrame:
    """Exactly one row: a station's stored maximum, null when it is unknown."""
    return stats_ops.station_max(_stations(spark, folder, store), station_id)


def station_max_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-station maxima, materialised once so repeated lookups need no rescan."""
    return lookup_ops.StationMaxCache(read_changed(spark, folder, "stations")).summary()


def stations_row_count(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Size and emptiness guard: all rows and the rows usable for training."""
    return stats_ops.stations_row_count(_stations(spark, folder, store))


def approx_tmax_median(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median daily value per station, from mergeable quantile sketches."""
    return stats_ops.approx_tmax_median(read_stations(spark, folder))


def setup_stations_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the namespace and table if absent (twice, to show it is safe to repeat)."""
    store, _ = _store(spark, folder, "setup")
    store.setup()
    return store.snapshot()


def station_lookup_batch(spark: SparkSession, folder: str) -> DataFrame:
    """A batch of lookup requests answered from materialised maxima, with whether a repeat could be served."""
    cache = lookup_ops.StationMaxCache(read_changed(spark, folder, "stations"))
    return lookup_ops.answer_lookups(read_lookups(spark, folder), cache.summary())


# ---- ingest ---------------------------------------------------------------


def _ingest(
    spark: SparkSession,
    folder: str,
    name: str,
    max_records: int | None = None,
    times: int = 1,
    store: str | None = None,
):
    table, root = _store(spark, folder, name, store)
    sink = TopicSink(path=f"{root}/topic")
    quarantine = Quarantine(spark, f"{root}/quarantine")
    readings = read_readings(spark, folder)
    result = None
    for _ in range(times):
        # A lasting table is rewritten only now and then; until then its readers merge the batches.
        compact = store is None or table.pending_batches() >= MERGED_WHEN_READ
        result = ingest_readings(
            readings, table, sink, quarantine, max_records, compact=compact, progress_path=f"{root}/progress"
        )
    return table, result


def ingest_readings_job(
    spark: SparkSession, folder: str, max_records: int | None = None, store: str | None = None
) -> DataFrame:
    """Batch ingest into the stored table; returns the stored table."""
    _, result = _ingest(spark, folder, "ingest", max_records, store=store)
    return result.table


def ingest_bounded(spark: SparkSession, folder: str, max_records: int | None = DEFAULT_BOUND) -> DataFrame:
    """Ingest that stops after the first ``max_records`` accepted readings in seq order."""
    store, _ = _ingest(spark, folder, "bounded", max_records=max_records)
    return store.snapshot()


def ingest_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The same readings ingested twice; the second run leaves the stored table unchanged."""
    store, _ = _ingest(spark, folder, "replay", times=2)
    return store.snapshot()


def upsert_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed upsert of the accepted readings into the stored table, the latest arrival winning."""
    store, _ = _store(spark, folder, "upsert")
    return store.upsert(reading_ops.accepted_candidates(read_readings(spark, folder)))


def stations_compaction(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Readings land as pending batches (cut by seq); compaction folds them into a new snapshot."""
    store, _ = _store(spark, folder, "compaction")
    cand = reading_ops.accepted_candidates(read_readings(spark, folder))
    store.append_batches(cand.withColumn("batch", F.pmod(F.col("seq"), F.lit(batches))))
    return store.compact()


def stations_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change feed of an upsert: station-days inserted or replaced, with old and new values."""
    incoming = reading_ops.accepted_candidates(read_readings(spark, folder))
    return latest_ops.station_changes(read_stations(spark, folder), incoming)


def merged_station_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of the stored table after the feed is merged into it."""
    return stats_ops.station_stats(_merged(spark, folder))


def merged_station_max_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the maxima after an ingest, discarding the summary built before it."""
    cache = lookup_ops.StationMaxCache(read_changed(spark, folder, "stations"))
    cache.summary()
    cache.refresh(_merged(spark, folder))
    return cache.summary()


def lowered_maxima(spark: SparkSession, folder: str) -> DataFrame:
    """Stations whose maximum fell because the ingest overwrote the day that held it."""
    before = stats_ops.station_max_summary(read_stations(spark, folder))
    after = stats_ops.station_max_summary(_merged(spark, folder))
    return stats_ops.lowered_maxima(before, after)


def ingest_and_process(
    spark: SparkSession, folder: str, max_records: int | None = None, store: str | None = None
) -> DataFrame:
    """Ingest the feed, then process the stored table (statistics, sweep, saved tree)."""
    table, result = _ingest(spark, folder, "run", max_records, store=store)
    root = table.root
    result = process_stations(spark, result.table, f"{root}/models/dt_model_10", f"{root}/metrics")
    return result.stats


# ---- topic ----------------------------------------------------------------


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each topic message parsed into a reading, or the reason it cannot be; the latter are quarantined too."""
    root = work_dir(spark, "decode")
    decoded = _written(message_ops.decode_messages(read_messages(spark, folder)), f"{root}/decoded")
    decoded.where("status <> 'ok'").select("partition", "offset", "key_text", "status").write.parquet(f"{root}/quarantine")
    return decoded


def key_mismatch_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose key does not name the station inside the value."""
    return message_ops.key_mismatch_messages(read_messages(spark, folder))


def topic_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Producer retries: the same key, value and create time at several offsets."""
    return message_ops.topic_duplicates(read_messages(spark, folder))


def topic_partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, distinct keys and share of all messages per topic partition."""
    return message_ops.topic_partition_load(read_messages(spark, folder))


def latest_per_day_from_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded topic readings reduced to the latest message per station and day."""
    return message_ops.latest_per_day_from_topic(read_messages(spark, folder))


def ingest_from_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the topic, quarantine bad messages, upsert the rest into a new table version."""
    store, root = _store(spark, folder, "from-topic")
    decoded = _written(message_ops.decode_messages(read_messages(spark, folder), "timestamp"), f"{root}/decoded")
    message_ops.quarantined_messages(decoded).write.mode("append").parquet(f"{root}/quarantine")
    merged = message_ops.merge_topic_candidates(store.snapshot(), message_ops.decoded_candidates(decoded))
    table = store.replace_with(merged)
    return table.select("id", "date", "tmax", "tmin")


# ---- training -------------------------------------------------------------


def complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows usable for training: both daily values present and not NaN."""
    return ml.complete_rows(read_stations(spark, folder))


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Complete rows with their [tmax, tmin] feature array."""
    return ml.feature_vectors(read_stations(spark, folder))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Complete rows tagged by the repeatable key-hash 80/20 split."""
    return ml.train_test_split(read_stations(spark, folder))


def baseline_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Test error of predicting every tmax by the training mean: the baseline the trees are judged against."""
    return ml.baseline_rmse(read_stations(spark, folder))


def process_stations_job(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The processing run: statistics returned; metrics table and depth-10 tree saved."""
    root = store.rstrip("/") if store else work_dir(spark, "process")
    return process_stations(spark, _stations(spark, folder, store), f"{root}/models/dt_model_10", f"{root}/metrics").stats


def depth_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE of trees at depths 1, 5, 10, 15 and 20 fitted on one split."""
    root = work_dir(spark, "sweep")
    return process_stations(spark, read_stations(spark, folder), f"{root}/models/dt_model_10", f"{root}/metrics").metrics


def tree_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """How deep each tree of the sweep grew and how many leaves it has."""
    split = ml.prepare_split(read_stations(spark, folder))
    try:
        sweep = ml.depth_sweep(split)
    finally:
        split.release()
    return spark.createDataFrame(ml.tree_sizes(sweep), "depth int, tree_depth int, leaves bigint")


def _fit_saved(spark: SparkSession, folder: str, name: str):
    """The split, the tree fitted on it and where it is saved; the split's rows are read anew when asked for."""
    split = ml.prepare_split(read_stations(spark, folder))
    try:
        model = ml.tree(ml.SAVED_DEPTH).fit(split.train)
    finally:
        split.release()
    path = f"{work_dir(spark, name)}/models/dt_model_{ml.SAVED_DEPTH}"
    ml.save_model(model, path)
    return split, model, path


def tree_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The depth-10 tree fitted on training rows, scoring the test rows."""
    split, model, _ = _fit_saved(spark, folder, "tree")
    return model.transform(split.test).select("id", "date", "tmax", "prediction")


def model_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The depth-10 tree saved, reloaded, and both scoring the test rows."""
    split, model, path = _fit_saved(spark, folder, "round-trip")
    ml.save_model(model, path)  # a second save to the same path replaces the first
    reloaded = ml.load_model(path).copy()
    reloaded = reloaded.setPredictionCol("reloaded_prediction")
    return reloaded.transform(model.transform(split.test)).select("id", "date", "prediction", "reloaded_prediction")


def score_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete stored row scored by the saved depth-10 tree."""
    _, _, path = _fit_saved(spark, folder, "score")
    rows = ml.assemble(ml.complete_rows(read_stations(spark, folder)))
    return ml.load_model(path).transform(rows).select("id", "date", "tmax", "prediction")


def asof_station_max(spark: SparkSession, folder: str) -> DataFrame:
    """Each lookup answered with the maximum as it stood when the request arrived."""
    accepted = reading_ops.accepted_candidates(read_readings(spark, folder), with_received=True)
    return lookup_ops.asof_station_max(read_lookups(spark, folder), read_stations(spark, folder), accepted)


def stale_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Requests a never-invalidated maxima summary would answer differently from the as-of maximum."""
    stations = read_stations(spark, folder)
    asof = asof_station_max(spark, folder)
    served = lookup_ops.StationMaxCache(stations).summary()
    return lookup_ops.stale_lookups(asof, read_lookups(spark, folder), served)


def rejections_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Per station text, distinct readings rejected for a bad date or a missing value."""
    return reading_ops.rejections_by_station(read_readings(spark, folder))
