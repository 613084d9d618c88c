"""Finding and undoing what went wrong in the stored table: faulty deliveries, lost writes, gaps, misspelt ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.validation import has_station, parse_day
from stationlake.operators.latest import arrival_rank
from stationlake.operators.readings import distinct_readings, utc_day
from stationlake.schemas import STATION_COLUMNS


def revoked_days(stored: DataFrame, accepted: DataFrame, faulty: Column) -> DataFrame:
    """Station-days that a faulty delivery still holds, with what each held without it.

    ``stored`` is the table before the ingest and ``accepted`` the candidates ingested, with the columns that
    ``faulty`` reads. The winner with and without the faulty rows comes from one aggregation.

    Returns (id, date, action, faulty_tmax, tmax, tmin, seq). A day that only faulty rows hold is to be removed.
    """
    before = stored.select(*STATION_COLUMNS, arrival_rank("seq", incoming=False).alias("_rank"), F.lit(False).alias("_faulty"))
    both = before.unionByName(accepted.select(*STATION_COLUMNS, arrival_rank("seq").alias("_rank"), F.coalesce(faulty, F.lit(False)).alias("_faulty")))
    sound = F.when(~F.col("_faulty"), F.col("_rank"))
    found = both.groupBy("id", "date").agg(
        F.max_by("_faulty", "_rank").alias("_held"),
        F.max_by("tmax", "_rank").alias("faulty_tmax"),
        F.max(sound).alias("_sound"),
        *[F.max_by(c, sound).alias(c) for c in ("tmax", "tmin", "seq")],
    )
    action = F.when(F.col("_sound").isNull(), "remove").otherwise("restore")
    return found.where("_held").select("id", "date", action.alias("action"), "faulty_tmax", "tmax", "tmin", "seq")


def with_revoked_days(stored: DataFrame, revoked: DataFrame) -> DataFrame:
    """The stored table after the repairs that :func:`revoked_days` found."""
    repairs = revoked.select("id", "date", "action", *[F.col(c).alias(f"_{c}") for c in ("tmax", "tmin", "seq")])
    joined = stored.join(repairs, ["id", "date"], "left").where("action IS NULL OR action = 'restore'")
    value = lambda c: F.when(F.col("action").isNull(), F.col(c)).otherwise(F.col(f"_{c}")).alias(c)
    return joined.select("id", "date", value("tmax"), value("tmin"), value("seq"))


def disagreements(feed: DataFrame, topic: DataFrame) -> DataFrame:
    """Station-days on which the latest reading of the feed and that of the topic differ, or only one side has any.

    Both sides have (id, date, tmax), one row per day, and usually come from aggregations by
    day, whose partitioning the join keeps. NaN equals NaN.
    """
    side = lambda df, name: df.select("id", "date", F.col("tmax").alias(f"{name}_tmax"), F.lit(True).alias(f"_{name}"))
    status = (
        F.when(F.col("_topic").isNull(), "not_published")
        .when(F.col("_feed").isNull(), "not_in_feed")
        .when(~F.col("feed_tmax").eqNullSafe(F.col("topic_tmax")), "differs")
    )
    joined = side(feed, "feed").join(side(topic, "topic"), ["id", "date"], "full")
    return joined.select("id", "date", status.alias("status"), "feed_tmax", "topic_tmax").where("status IS NOT NULL")


def daily_runs(stored: DataFrame, readings: DataFrame) -> DataFrame:
    """What each run changes when the feed is ingested day by day (UTC) into ``stored``.

    Each station-day is reduced to its best reading of every run. A run inserts the day if nothing held
    it before, and replaces it if its reading is later than all before. So no run has to wait for the one before it.
    """
    rows = distinct_readings(readings, ["seq", "station_id", "date", "degrees", "received_at"])
    day = parse_day("date")
    rows = rows.select("seq", F.col("station_id").alias("id"), day.alias("date"), utc_day("received_at").alias("run_date"),
                       (has_station("station_id") & day.isNotNull() & F.col("degrees").isNotNull()).alias("ok"))
    received = rows.groupBy("run_date").agg(F.count("*").alias("received"), F.count_if("ok").alias("accepted"))
    best = rows.where("ok").groupBy("id", "date", "run_date").agg(F.max(arrival_rank("seq")).alias("rank"))
    held = stored.select("id", "date", F.lit(None).cast("date").alias("run_date"), arrival_rank("seq", incoming=False).alias("rank"))
    # At most one row a run for each station-day.
    earlier = Window.partitionBy("id", "date").orderBy(F.col("run_date").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    moves = held.unionByName(best).withColumn("before", F.max("rank").over(earlier)).where("run_date IS NOT NULL")
    changes = moves.groupBy("run_date").agg(F.count_if(F.col("before").isNull()).alias("inserted"), F.count_if(F.col("rank") > F.col("before")).alias("replaced"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    # One row a day of the feed: the running total is a window over few rows.
    total = F.lit(stored.count()) + F.sum(count("inserted")).over(Window.orderBy("run_date"))
    return received.join(changes, "run_date", "left").select(
        "run_date", "received", "accepted", (F.col("received") - F.col("accepted")).alias("rejected"),
        count("inserted").alias("inserted"), count("replaced").alias("replaced"), total.alias("table_rows"),
    )


def outages(stored: DataFrame, readings: DataFrame) -> DataFrame:
    """Runs of days that each station lacks, after its first day with a value and before the feed's last day.

    ``stored`` is the table after the ingest of ``readings``. A value that is null or NaN does not hold a day;
    ``empty_readings`` counts the readings that came without one, to tell an empty sensor from a silent station.
    """
    newest = F.date_sub(utc_day(F.max("received_at")), 1)
    end = F.lit(readings.agg(newest.alias("end")).first()["end"]).cast("date")
    held = stored.where("tmax IS NOT NULL AND NOT isnan(tmax)").select("id", "date", F.lit(True).alias("held"), F.lit(0).cast("bigint").alias("empty"))
    day = parse_day("date")
    empty = readings.where(has_station("station_id") & day.isNotNull() & (F.col("degrees").isNull() | F.isnan("degrees")))
    empty = empty.groupBy(F.col("station_id").alias("id"), day.alias("date")).agg(F.countDistinct("seq").alias("empty"))
    days = held.unionByName(empty.where(F.col("date") <= end).select("id", "date", F.lit(False).alias("held"), "empty"))
    days = days.groupBy("id", "date").agg(F.bool_or("held").alias("held"), F.sum("empty").alias("empty"))
    in_order = Window.partitionBy("id").orderBy("date")
    # Every held day begins a run of its own, with the days after it that are not held.
    runs = days.withColumn("start", F.last(F.when(F.col("held"), F.col("date")), ignorenulls=True).over(in_order)).where("start IS NOT NULL")
    runs = runs.groupBy("id", "start").agg(F.sum(F.when(~F.col("held"), F.col("empty")).otherwise(0)).alias("empty_readings"))
    following = F.lead("start").over(Window.partitionBy("id").orderBy("start"))
    runs = runs.withColumns({"first_day": F.date_add("start", 1), "last_day": F.least(F.date_sub(following, 1), end)})
    return runs.where("first_day <= last_day").select(
        "id", "first_day", "last_day", (F.datediff("last_day", "first_day") + 1).cast("bigint").alias("days"),
        (F.col("last_day") == end).alias("ongoing"), "empty_readings",
    )


# Full-width forms of the characters from ! to ~, and the wide space, with their plain forms.
_WIDE = "".join(map(chr, range(0xFF01, 0xFF5F))) + "　"
_PLAIN = "".join(map(chr, range(0x21, 0x7F))) + " "
_UPPER = "".join(map(chr, range(ord("A"), ord("Z") + 1)))


def plain_id(station: Column | str) -> Column:
    """A station id without what people and keyboards vary: width, case and surrounding white space."""
    trimmed = F.regexp_replace(F.translate(station, _WIDE, _PLAIN), r"^[\t-\r ]+|[\t-\r ]+\z", "")
    return F.translate(trimmed, _UPPER, _UPPER.lower())


def station_spellings(stored: DataFrame) -> DataFrame:
    """Every id of the stored table with the spelling most rows of its station use, as (id, rows, station_id).

    Among equally frequent spellings the shortest is meant, then the smallest. ``station_id`` is null for blank ids.
    """
    ids = stored.groupBy("id").agg(F.count("*").alias("rows")).withColumn("plain", plain_id("id"))
    best = Window.partitionBy("plain").orderBy(F.desc("rows"), F.length("id"), "id")
    return ids.select("id", "rows", F.when(F.col("plain") != "", F.first("id").over(best)).alias("station_id"))


def with_repaired_ids(stored: DataFrame, spellings: DataFrame) -> DataFrame:
    """The stored table with every row under its station's id, the latest arrival of each day staying."""
    moved = stored.join(spellings.where("station_id IS NOT NULL").select("id", "station_id"), "id")
    # As many rows as the station has spellings compete for a day.
    best = Window.partitionBy("station_id", "date").orderBy(F.desc_nulls_last("seq"), F.desc(F.col("id") == F.col("station_id")), "id")
    kept = moved.withColumn("_place", F.row_number().over(best)).where("_place = 1")
    return kept.select(F.col("station_id").alias("id"), "date", "tmax", "tmin", "seq")
