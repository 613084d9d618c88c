from __future__ import annotations

from stationlake.__main__ import available_jobs, main


def test_every_job_is_reachable_from_the_command_line():
    names = set(available_jobs())
    for expected in ("ingest_readings", "ingest_and_process", "station_stats", "asof_station_max", "depth_sweep"):
        assert expected in names


def test_command_line_writes_the_result(spark, sf_small, tmp_path):
    out = str(tmp_path / "stats")
    assert main(["station_stats", "--tables", sf_small, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf_small}/stations.parquet").select("id").distinct().count()
