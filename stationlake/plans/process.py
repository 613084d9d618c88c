"""The processing run on the stored table: statistics, then the tree sweep.

The statistics are returned lazily. Training runs only when the table has
complete rows; the split is persisted once for all depths, the metrics are
written as a table and the depth-10 tree (fitted on training rows) is saved,
replacing any earlier model.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators.ml import (
    SAVED_DEPTH,
    SWEEP_DEPTHS,
    SweepResult,
    depth_sweep,
    prepare_split,
    save_model,
)
from stationlake.operators.stats import station_stats, stations_row_count
from stationlake.schemas import METRICS

log = logging.getLogger(__name__)


@dataclass
class ProcessResult:
    stats: DataFrame
    metrics: DataFrame
    sweep: SweepResult | None


def process_stations(
    spark: SparkSession,
    stations: DataFrame,
    model_path: str | None = None,
    metrics_path: str | None = None,
    depths: tuple[int, ...] = SWEEP_DEPTHS,
    saved_depth: int = SAVED_DEPTH,
) -> ProcessResult:
    """Statistics of ``stations`` and, when it has complete rows, the depth sweep."""
    stats = station_stats(stations)
    guard = stations_row_count(stations).collect()[0]
    empty_metrics = spark.createDataFrame([], METRICS)
    if guard["rows"] == 0:
        log.warning("the stored table is empty: nothing to process")
        return ProcessResult(stats, empty_metrics, None)
    if guard["complete_rows"] == 0:
        log.warning("no complete rows: statistics only")
        return ProcessResult(stats, empty_metrics, None)
    split = prepare_split(stations)
    try:
        sweep = depth_sweep(split, depths)
    finally:
        split.release()
    metrics = sweep.metrics_frame(spark)
    if metrics_path is not None:
        metrics.coalesce(1).write.mode("overwrite").parquet(metrics_path)
    if model_path is not None and saved_depth in sweep.models:
        save_model(sweep.models[saved_depth], model_path)
        log.info("saved the depth-%d tree to %s", saved_depth, model_path)
    return ProcessResult(stats, metrics, sweep)
