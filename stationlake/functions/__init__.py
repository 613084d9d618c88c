"""Column expressions shared by the jobs; all run inside the JVM."""

from stationlake.functions.validation import (
    ACCEPT_REASONS,
    DEGREE_OFFSET,
    has_station,
    is_accepted,
    parse_day,
    rejection_reason,
)

__all__ = [
    "ACCEPT_REASONS",
    "DEGREE_OFFSET",
    "has_station",
    "is_accepted",
    "parse_day",
    "rejection_reason",
]
