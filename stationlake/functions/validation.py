"""Validation rules of a reading: what makes it storable, and why not."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date text is accepted only as exactly ten characters yyyy-MM-dd naming a real day.
DATE_PATTERN = "yyyy-MM-dd"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# tmin is derived as tmax minus this many degrees.
DEGREE_OFFSET = 5.0

# Rejection reasons, in the order they are tested.
ACCEPT_REASONS = ("no_station", "bad_date", "no_degrees")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(text: Column | str) -> Column:
    """The calendar day named by ``text``, or null unless it is exactly yyyy-MM-dd.

    ``try_to_date`` alone would accept some malformed text, and a plain cast
    aborts the job under ANSI mode, so the shape is checked first.
    """
    t = _col(text)
    day = F.try_to_date(t, DATE_PATTERN)
    return F.when(t.rlike(DATE_SHAPE) & (F.year(day) >= 1), day)


def has_station(station: Column | str) -> Column:
    """True when the station id is present and not empty; never null."""
    s = _col(station)
    return F.coalesce(s.isNotNull() & (s != F.lit("")), F.lit(False))


def rejection_reason(
    station: Column | str = "station_id",
    date: Column | str = "date",
    degrees: Column | str = "degrees",
) -> Column:
    """The first reason a reading cannot be stored, or null when it can."""
    return (
        F.when(~has_station(station), F.lit("no_station"))
        .when(parse_day(date).isNull(), F.lit("bad_date"))
        .when(_col(degrees).isNull(), F.lit("no_degrees"))
    )


def is_accepted(
    station: Column | str = "station_id",
    date: Column | str = "date",
    degrees: Column | str = "degrees",
) -> Column:
    """True when a reading can be stored; never null."""
    return rejection_reason(station, date, degrees).isNull()


def is_complete(tmax: Column | str = "tmax", tmin: Column | str = "tmin") -> Column:
    """True when both daily values are present and not NaN; never null."""
    a, b = _col(tmax), _col(tmin)
    return F.coalesce(a.isNotNull() & b.isNotNull() & ~F.isnan(a) & ~F.isnan(b), F.lit(False))
