"""Repeatable train/test assignment of a stored row from its key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seed of the split and of the trees.
SPLIT_SEED = 41
# A row is a test row when its bucket (0-99) is at least this value: an 80/20 split.
TEST_BUCKET_FROM = 80


def split_bucket(id_col: str = "id", date_col: str = "date", seed: int = SPLIT_SEED) -> Column:
    """Bucket 0-99 from the first 8 hex digits of MD5('seed|id|yyyy-MM-dd').

    It depends only on the row's key, so it does not change with partitioning
    or row order, unlike a sampled split.
    """
    text = F.concat(F.lit(f"{seed}|"), F.col(id_col), F.lit("|"), F.date_format(F.col(date_col), "yyyy-MM-dd"))
    head = F.substring(F.md5(F.encode(text, "UTF-8")), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(100)).cast("int")


def in_test(id_col: str = "id", date_col: str = "date", seed: int = SPLIT_SEED) -> Column:
    """True for the roughly 20% of rows held out for evaluation."""
    return split_bucket(id_col, date_col, seed) >= F.lit(TEST_BUCKET_FROM)
