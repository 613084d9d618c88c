"""Operators on the keyed topic: encoding, decoding and topic health.

A message is keyed by the UTF-8 station id and carries the reading as a
three-field JSON report. Decoding is done once per message inside the JVM;
the topic's own ordering is ``(timestamp, partition, offset)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationlake.functions.messages import decode_columns, message_key, message_value, parse_value
from stationlake.functions.validation import DEGREE_OFFSET, is_accepted, parse_day, rejection_reason
from stationlake.operators.readings import distinct_readings
from stationlake.schemas import STATION_COLUMNS


def encode_distinct(readings: DataFrame) -> DataFrame:
    """``(seq, key, value)`` for readings that are already one row per seq."""
    return readings.select("seq", message_key("station_id").alias("key"), message_value().alias("value"))


def encode_messages(readings: DataFrame) -> DataFrame:
    """One keyed message per distinct reading, valid or not: ``(seq, key, value)``."""
    return encode_distinct(distinct_readings(readings, ["seq", "station_id", "date", "degrees"]))


def decode_messages(messages: DataFrame, *kept: str, named_numbers: bool = False) -> DataFrame:
    """Each message parsed into a reading, or the reason it cannot be; ``kept`` names further columns to keep.

    ``status`` is the first of 'null_value', 'bad_json', 'missing_field',
    'bad_type' that applies, else 'ok'; reading fields are filled only for
    'ok' messages.
    """
    parsed = messages.select("partition", "offset", "key", "value", *kept, parse_value("value").alias("_parsed"))
    dec = decode_columns("value", "_parsed", named_numbers)
    return parsed.select(
        "partition",
        "offset",
        *kept,
        F.col("key").cast("string").alias("key_text"),
        dec["station_id"].alias("station_id"),
        dec["date"].alias("date"),
        dec["degrees"].alias("degrees"),
        dec["status"].alias("status"),
    )


def quarantined_messages(decoded: DataFrame) -> DataFrame:
    """Messages that yield no storable reading, with their position in the topic and the reason.

    ``status`` says why a message does not decode, or why its reading is rejected.
    """
    problem = F.when(F.col("status") != F.lit("ok"), F.col("status")).otherwise(rejection_reason())
    return decoded.withColumn("status", problem).where("status IS NOT NULL").select(
        "partition", "offset", "key_text", "status"
    )


def key_mismatch_messages(messages: DataFrame) -> DataFrame:
    """Decoded messages whose key does not name the station inside the value."""
    dec = decode_messages(messages)
    return dec.where((F.col("status") == F.lit("ok")) & ~F.col("key_text").eqNullSafe(F.col("station_id"))).select(
        "partition", "offset", "key_text", "station_id"
    )


def topic_duplicates(messages: DataFrame) -> DataFrame:
    """Producer retries: the same key, value and create time at several offsets of a partition."""
    groups = messages.groupBy("partition", "key", "value", "timestamp").agg(
        F.min("offset").alias("first_offset"), F.count("*").alias("copies")
    )
    return groups.where(F.col("copies") > 1).select(
        "partition", F.col("key").cast("string").alias("key_text"), "first_offset", "copies"
    )


def topic_partition_load(messages: DataFrame) -> DataFrame:
    """Messages, distinct keys and share of all messages per topic partition."""
    per = messages.groupBy("partition").agg(F.count("*").alias("messages"), F.countDistinct("key").alias("keys"))
    # One row per topic partition: the total is a window over a handful of rows.
    total = F.sum("messages").over(Window.partitionBy())
    return per.select("partition", "messages", "keys", (F.col("messages") / total).alias("share"))


# Stored rows sort before every message: below any create time Spark can represent.
_BEFORE_ALL_MESSAGES = -(1 << 63)


def _position() -> Column:
    """``(partition, offset)`` packed into one DECIMAL(38,0) that orders like the pair."""
    def big(n: int) -> Column:
        return F.expr(f"CAST({n} AS DECIMAL(38,0))")

    part = F.col("partition").cast("decimal(38,0)") + big(1 << 31)
    off = F.col("offset").cast("decimal(38,0)") + big(1 << 63)
    return part * big(1 << 64) + off


def topic_candidates(messages: DataFrame, offset: float = DEGREE_OFFSET) -> DataFrame:
    """Accepted readings of the topic, with their topic order."""
    return decoded_candidates(decode_messages(messages, "timestamp"), offset)


def decoded_candidates(decoded: DataFrame, offset: float = DEGREE_OFFSET) -> DataFrame:
    """Accepted readings among messages decoded with their ``timestamp``, with their topic order.

    The station comes from the value, not the key. The order
    ``(timestamp, partition, offset)`` is carried as two fixed-width columns,
    ``_ts`` (create time in microseconds) and ``_pos`` (partition and offset),
    so the reductions below stay hash aggregates.
    """
    return decoded.where((F.col("status") == F.lit("ok")) & is_accepted()).select(
        F.col("station_id").alias("id"),
        parse_day("date").alias("date"),
        F.col("degrees").alias("tmax"),
        (F.col("degrees") - F.lit(offset)).alias("tmin"),
        F.unix_micros("timestamp").alias("_ts"),
        _position().alias("_pos"),
    )


def latest_topic_state(candidates: DataFrame) -> DataFrame:
    """Reduce topic candidates to the latest per ``(id, date)``, keeping their topic order.

    Two hash aggregations: the latest position among messages with the same
    create time, then the latest create time (unique per key by then).
    """
    same_time = candidates.groupBy("id", "date", "_ts").agg(
        F.max_by("tmax", "_pos").alias("tmax"), F.max_by("tmin", "_pos").alias("tmin"), F.max("_pos").alias("_pos")
    )
    return same_time.groupBy("id", "date").agg(
        F.max_by("tmax", "_ts").alias("tmax"),
        F.max_by("tmin", "_ts").alias("tmin"),
        F.max_by("_pos", "_ts").alias("_pos"),
        F.max("_ts").alias("_ts"),
    )


def latest_per_day_from_topic(messages: DataFrame, offset: float = DEGREE_OFFSET) -> DataFrame:
    """Per ``(id, date)`` the reading of the message latest in topic order."""
    state = latest_topic_state(topic_candidates(messages, offset))
    return state.select("id", "date", "tmax", "tmin")


def merge_topic_candidates(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Upsert topic candidates ``(id, date, tmax, tmin, _ts, _pos)`` into a stored table.

    Every message is newer than every stored row. Stored keys with no message
    keep their row (and seq); rows won by a message have a null seq, since
    the topic carries none. Retried copies change nothing.
    """
    latest = latest_topic_state(candidates).select(
        "id", "date", "tmax", "tmin", F.lit(None).cast("bigint").alias("seq"), "_ts"
    )
    both = stored.select("id", "date", "tmax", "tmin", "seq", F.lit(_BEFORE_ALL_MESSAGES).cast("bigint").alias("_ts"))
    out = both.unionByName(latest).groupBy("id", "date").agg(
        F.max_by("tmax", "_ts").alias("tmax"), F.max_by("tmin", "_ts").alias("tmin"), F.max_by("seq", "_ts").alias("seq")
    )
    return out


def merge_topic_into(stored: DataFrame, messages: DataFrame, offset: float = DEGREE_OFFSET) -> DataFrame:
    """Upsert the accepted readings decoded from ``messages`` into a stored table."""
    return merge_topic_candidates(stored, topic_candidates(messages, offset))


__all__ = [
    "STATION_COLUMNS",
    "decode_messages",
    "encode_messages",
    "key_mismatch_messages",
    "latest_per_day_from_topic",
    "latest_topic_state",
    "merge_topic_candidates",
    "merge_topic_into",
    "quarantined_messages",
    "topic_candidates",
    "topic_duplicates",
    "topic_partition_load",
]
