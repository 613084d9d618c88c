"""Fixed schemas of the tables the jobs read and write."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw reading feed: one row per delivered reading; seq is the arrival order.
READINGS = StructType(
    [
        StructField("seq", LongType()),
        StructField("station_id", StringType()),
        StructField("date", StringType()),
        StructField("degrees", DoubleType()),
        StructField("received_at", TimestampType()),
    ]
)

# Keyed topic as read back from the message log.
MESSAGES = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Stored station-day table, unique on (id, date).
STATIONS = StructType(
    [
        StructField("id", StringType()),
        StructField("date", DateType()),
        StructField("tmax", DoubleType()),
        StructField("tmin", DoubleType()),
        StructField("seq", LongType()),
    ]
)

# Requests for a station's maximum.
LOOKUPS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("station_id", StringType()),
        StructField("asked_at", TimestampType()),
    ]
)

STATION_STATS = StructType(
    [
        StructField("id", StringType()),
        StructField("record_count", LongType()),
        StructField("avg_temp", DoubleType()),
        StructField("max_temp", DoubleType()),
    ]
)

METRICS = StructType([StructField("depth", IntegerType()), StructField("rmse", DoubleType())])

REJECTED = StructType(
    [
        StructField("seq", LongType()),
        StructField("station_id", StringType()),
        StructField("date", StringType()),
        StructField("degrees", DoubleType()),
        StructField("reason", StringType()),
    ]
)

LOOKUP_ANSWERS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("station_id", StringType()),
        StructField("max_temp", DoubleType()),
        StructField("cached", BooleanType()),
    ]
)

# Parquet log standing in for the topic: the message plus its arrival order.
TOPIC_LOG = StructType(
    [
        StructField("seq", LongType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("partition", IntegerType()),
    ]
)

STATION_COLUMNS = [f.name for f in STATIONS.fields]
