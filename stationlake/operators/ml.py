"""Regression trees for the daily value ``tmax`` with MLlib.

Rows usable for training have both daily values. By default the features are
``[tmax, tmin]`` and the label is ``tmax``, so the label is itself a feature:
the model reproduces the stored value rather than forecasting it. The feature
columns are a parameter for callers who want a real forecasting setup.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.split import SPLIT_SEED, in_test
from stationlake.functions.validation import is_complete
from stationlake.schemas import METRICS

log = logging.getLogger(__name__)

# Depths of the sweep, and the depth whose tree is saved.
SWEEP_DEPTHS = (1, 5, 10, 15, 20)
SAVED_DEPTH = 10
LABEL = "tmax"
FEATURE_COLUMNS = ("tmax", "tmin")


def complete_rows(stations: DataFrame) -> DataFrame:
    """Stored rows whose tmax and tmin are both present and not NaN."""
    return stations.where(is_complete("tmax", "tmin"))


def assemble(df: DataFrame, feature_cols: Sequence[str] = FEATURE_COLUMNS, output: str = "features") -> DataFrame:
    """Add the feature vector; rows must be complete."""
    return VectorAssembler(inputCols=list(feature_cols), outputCol=output).transform(df)


def feature_vectors(stations: DataFrame, feature_cols: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Complete rows with their features as ``array<double>``."""
    vec = assemble(complete_rows(stations), feature_cols)
    return vec.select("id", "date", "tmax", "tmin", vector_to_array("features").alias("features"))


def train_test_split(stations: DataFrame) -> DataFrame:
    """Complete rows tagged ``in_test`` by the key-hash split (about 20% test)."""
    return complete_rows(stations).select("id", "date", in_test("id", "date").alias("in_test"))


def rmse(predictions: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """One row: root mean squared error of ``prediction`` against ``label``."""
    err = F.col(label) - F.col(prediction)
    return predictions.agg(F.sqrt(F.avg(err * err)).alias("rmse"))


def baseline_rmse(stations: DataFrame, label: str = LABEL) -> DataFrame:
    """Error of predicting every test row by the training mean.

    The training mean is one aggregated row; it is then a literal in the
    test-side aggregation, so both passes are plain partial aggregations.
    """
    tagged = complete_rows(stations).select(F.col(label).alias("y"), in_test("id", "date").alias("t"))
    train = tagged.where(~F.col("t")).agg(F.count("*").alias("n"), F.avg("y").alias("m")).collect()[0]
    mean = train["m"]
    test = tagged.where(F.col("t"))
    err = F.col("y") - F.lit(mean).cast("double")
    scored = test.agg(F.count("*").alias("test_rows"), F.sqrt(F.avg(err * err)).alias("rmse"))
    return scored.select(
        F.lit(int(train["n"])).cast("bigint").alias("train_rows"),
        "test_rows",
        F.lit(mean).cast("double").alias("train_mean"),
        F.when((F.lit(int(train["n"])) > 0) & (F.col("test_rows") > 0), F.col("rmse")).alias("rmse"),
    )


def tree(depth: int, feature_col: str = "features", label: str = LABEL) -> DecisionTreeRegressor:
    """Squared-error regression tree with the job's seed; other settings are MLlib defaults."""
    return DecisionTreeRegressor(maxDepth=depth, labelCol=label, featuresCol=feature_col, seed=SPLIT_SEED)


@dataclass
class PreparedSplit:
    """Assembled complete rows, split once and persisted for every fit."""

    data: DataFrame
    train: DataFrame
    test: DataFrame
    train_rows: int
    test_rows: int

    def release(self) -> None:
        self.data.unpersist()


def prepare_split(
    stations: DataFrame,
    feature_cols: Sequence[str] = FEATURE_COLUMNS,
    storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
    method: str = "hash",
) -> PreparedSplit:
    """Assemble complete rows and split them once, persisted for every fit.

    ``method="hash"`` (default) puts a row in the test set by the MD5 bucket
    of its key, so the split does not change with partitioning or order.
    ``method="random"`` uses ``randomSplit([0.8, 0.2], seed=41)`` instead,
    which depends on the input's partitioning.
    """
    assembled = assemble(complete_rows(stations), feature_cols)
    if method == "hash":
        data = assembled.withColumn("in_test", in_test("id", "date"))
    elif method == "random":
        train, test = assembled.randomSplit([0.8, 0.2], seed=SPLIT_SEED)
        data = train.withColumn("in_test", F.lit(False)).unionByName(test.withColumn("in_test", F.lit(True)))
    else:
        raise ValueError(f"unknown split method {method!r}")
    return _persisted_split(data, storage_level)


def split_examples(examples: DataFrame, storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> PreparedSplit:
    """Examples with their feature vector, split by the hash of (id, date) and persisted for every fit."""
    return _persisted_split(examples.withColumn("in_test", in_test("id", "date")), storage_level)


def _persisted_split(data: DataFrame, storage_level: StorageLevel) -> PreparedSplit:
    data = data.persist(storage_level)
    counts = data.groupBy("in_test").count().collect()
    by = {r["in_test"]: r["count"] for r in counts}
    return PreparedSplit(
        data,
        data.where(~F.col("in_test")),
        data.where(F.col("in_test")),
        int(by.get(False, 0)),
        int(by.get(True, 0)),
    )


@dataclass
class SweepResult:
    """Per-depth test RMSE and the fitted trees of a sweep."""

    metrics: list[tuple[int, float]]
    models: dict[int, DecisionTreeRegressionModel] = field(default_factory=dict)

    def metrics_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.metrics, METRICS)


def depth_sweep(
    split: PreparedSplit,
    depths: Sequence[int] = SWEEP_DEPTHS,
    label: str = LABEL,
    parallelism: int = len(SWEEP_DEPTHS),
) -> SweepResult:
    """Fit one tree per depth on the training rows and score them all in one pass.

    Each fit reuses the persisted split; up to ``parallelism`` fits run at
    once, as MLlib's tuning does. The test rows are scored by every
    model in a single scan and one aggregation gives all RMSEs. A depth that
    fails to fit is logged and left out.
    """
    result = SweepResult(metrics=[])
    if split.train_rows == 0:
        return result

    def fit(depth: int):
        try:
            return depth, tree(depth, label=label).fit(split.train)
        except Exception:
            log.exception("fitting the depth-%d tree failed", depth)
            return depth, None

    # The fits are independent: submit them together so their jobs share the cluster.
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(depths)))) as pool:
        for depth, model in pool.map(inheritable_thread_target(split.train.sparkSession)(fit), depths):
            if model is not None:
                result.models[depth] = model
    if split.test_rows == 0 or not result.models:
        return result
    scored = split.test
    aggs = []
    for depth, model in result.models.items():
        col = f"prediction_{depth}"
        scored = model.copy({model.predictionCol: col}).transform(scored)
        err = F.col(label) - F.col(col)
        aggs.append(F.sqrt(F.avg(err * err)).alias(str(depth)))
    row = scored.agg(*aggs).collect()[0]
    result.metrics = [(d, float(row[str(d)])) for d in result.models if row[str(d)] is not None]
    return result


def save_model(model: DecisionTreeRegressionModel, path: str) -> None:
    """Save a tree, replacing any model already at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> DecisionTreeRegressionModel:
    return DecisionTreeRegressionModel.load(path)


def tree_sizes(result: SweepResult) -> list[tuple[int, int, int]]:
    """``(depth asked, depth reached, leaves)`` of each fitted tree."""
    return [(d, m.depth, (m.numNodes + 1) // 2) for d, m in sorted(result.models.items())]
