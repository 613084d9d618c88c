"""Batch and streaming readers of the station tables, with fixed schemas.

Schemas are declared, never inferred, so a reader costs no extra pass. A
column of another type fails the read; an absent one reads as null. The format and options are parameters; Parquet is
the default, and any Spark source with the same columns can be read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stationlake.schemas import LOOKUPS, MESSAGES, READINGS, STATIONS

SCHEMAS: dict[str, StructType] = {
    "readings": READINGS,
    "messages": MESSAGES,
    "stations": STATIONS,
    "lookups": LOOKUPS,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Scan a table with a declared schema; filters and projections reach the scan."""
    return spark.read.format(fmt).schema(schema).options(**(options or {})).load(path)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The same table as an unbounded stream of arriving files (or topic records)."""
    return spark.readStream.format(fmt).schema(schema).options(**(options or {})).load(path)


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the four station tables from a folder of Parquet tables."""
    return read_table(spark, table_path(folder, name), SCHEMAS[name])


def read_changed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a station table after dropping what the session still holds of its earlier files."""
    spark.catalog.refreshByPath(table_path(folder, name))
    return read_named(spark, folder, name)


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "readings")


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "messages")


def read_stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "stations")


def read_lookups(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "lookups")
