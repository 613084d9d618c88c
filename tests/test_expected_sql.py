"""Each job against the DuckDB statement of what it returns, over the same tables."""

from __future__ import annotations

import pytest

from oracle import duck, duck_rows, spark_rows
from stationlake.plans import jobs
from stationlake.plans import expected_sql as sql

CASES = [
    (jobs.typed_readings, sql.TYPED_READINGS_SQL),
    (jobs.accepted_readings, sql.ACCEPTED_READINGS_SQL),
    (jobs.rejected_readings, sql.REJECTED_READINGS_SQL),
    (jobs.rejection_report, sql.REJECTION_REPORT_SQL),
    (jobs.latest_per_day, sql.LATEST_PER_DAY_SQL),
    (jobs.ingest_count, sql.INGEST_COUNT_SQL),
    (jobs.ingest_progress, sql.INGEST_PROGRESS_SQL),
    (jobs.overwrite_audit, sql.OVERWRITE_AUDIT_SQL),
    (jobs.late_arrivals, sql.LATE_ARRIVALS_SQL),
    (jobs.redelivered_readings, sql.REDELIVERED_READINGS_SQL),
    (jobs.station_stats, sql.STATION_STATS_DUCKDB_SQL),
    (jobs.station_stats_sql, sql.STATION_STATS_DUCKDB_SQL),
    (jobs.top_stations, sql.TOP_STATIONS_SQL),
    (jobs.station_max, sql.STATION_MAX_SQL),
    (jobs.station_max_summary, sql.STATION_MAX_SUMMARY_SQL),
    (jobs.station_series, sql.STATION_SERIES_SQL),
    (jobs.stations_row_count, sql.STATIONS_ROW_COUNT_SQL),
    (jobs.setup_stations_table, sql.SETUP_STATIONS_TABLE_SQL),
    (jobs.complete_rows, sql.COMPLETE_ROWS_SQL),
    (jobs.feature_vectors, sql.FEATURE_VECTORS_SQL),
    (jobs.train_test_split, sql.TRAIN_TEST_SPLIT_SQL),
    (jobs.baseline_rmse, sql.BASELINE_RMSE_SQL),
    (jobs.ingest_readings_job, sql.MERGED_STATIONS_SQL),
    (jobs.ingest_replay, sql.MERGED_STATIONS_SQL),
    (jobs.ingest_bounded, sql.BOUNDED_MERGED_SQL),
    (jobs.upsert_stations, sql.MERGED_STATIONS_SQL),
    (jobs.stations_compaction, sql.MERGED_STATIONS_SQL),
    (jobs.merged_station_stats, sql.MERGED_STATION_STATS_SQL),
    (jobs.merged_station_max_summary, sql.MERGED_STATION_MAX_SUMMARY_SQL),
    (jobs.lowered_maxima, sql.LOWERED_MAXIMA_SQL),
    (jobs.stations_changes, sql.STATIONS_CHANGES_SQL),
    (jobs.station_lookup_batch, sql.STATION_LOOKUP_BATCH_SQL),
    (jobs.asof_station_max, sql.ASOF_STATION_MAX_SQL),
    (jobs.topic_duplicates, sql.TOPIC_DUPLICATES_SQL),
    (jobs.topic_partition_load, sql.TOPIC_PARTITION_LOAD_SQL),
    (jobs.ingest_and_process, sql.MERGED_STATION_STATS_SQL),
    (jobs.process_stations_job, sql.STATION_STATS_DUCKDB_SQL),
    (jobs.stale_lookups, sql.STALE_LOOKUPS_SQL),
    (jobs.rejections_by_station, sql.REJECTIONS_BY_STATION_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, sf_mid, job, statement):
    con = duck(sf_mid)
    assert spark_rows(job(spark, sf_mid)) == duck_rows(con, statement)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_expected_sql(spark, job, statement):
    """The same on the copy of the tables with nulls, repeated rows and repeated keys."""
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert spark_rows(job(spark, odd)) == duck_rows(duck(odd), statement)
