"""Forecasting a station's next daily value from the day before.

Nothing of the day to forecast is a feature, so the test error measures forecasting skill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREVIOUS = ("previous_tmax", "previous_tmin")
"""The features: yesterday's values."""


def _finite(column: str) -> Column:
    c = F.col(column)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))


def day_pairs(stations: DataFrame) -> DataFrame:
    """Stored days with a finite value whose previous calendar day has finite values too, as (id, date, tmax, previous_tmax, previous_tmin)."""
    in_order = Window.partitionBy("id").orderBy("date")
    before = {f"previous_{c}": F.lag(c).over(in_order) for c in ("date", "tmax", "tmin")}
    rows = stations.select("id", "date", "tmax", "tmin").withColumns(before)
    rows = rows.where((F.date_add("previous_date", 1) == F.col("date")) & _finite("tmax") & _finite("previous_tmax") & _finite("previous_tmin"))
    return rows.select("id", "date", "tmax", *PREVIOUS)


def coming_days(stations: DataFrame) -> DataFrame:
    """The day after each station's last stored day, with the features to forecast it; stations whose last day is incomplete are left out."""
    last = stations.groupBy("id").agg(F.max("date").alias("last"), *[F.max_by(c, "date").alias(f"previous_{c}") for c in ("tmax", "tmin")])
    return last.where(_finite("previous_tmax") & _finite("previous_tmin")).select("id", F.date_add("last", 1).alias("date"), *PREVIOUS)
