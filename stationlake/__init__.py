"""Station temperature analytics on Spark.

Readings arrive from weather stations as ``(seq, station_id, date, degrees,
received_at)``. This package validates them, publishes them as keyed
messages, keeps the latest reading for every station and day in a stored
table, answers per-station statistics and maxima, and fits, evaluates and
saves regression trees with MLlib. Every job is a plain DataFrame
transformation, so batch and Structured Streaming share the same code.
"""

__version__ = "0.1.0"
