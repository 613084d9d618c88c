"""Removal of lines that repeat an earlier line of the corpus, exactly or, if long enough, with one word changed, added or left out.

The deletion neighbourhood of a line is the line itself and every line it becomes by leaving
out one word. Two lines are within one edit exactly when these meet: a line
equals the other less one word, or both become the same by leaving out the word
at the same place. Variants are hashed keys, so this is a join on equal keys, and the place, kept beside
the key, verifies the distance. Only the earliest line of each key matters, so no pairs are formed.

Two lines within one edit also agree in their first or in their second half. Lines that share
no half with another line, nearly all, are left out before any variant is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.common import join_counted, read_corpus, saved
from stationlake.llm.words import mix, powers, slices, word_hashes

LEAST_WORDS = 5
"""Shorter lines with one word changed often say something else, so only their exact repeats go."""


class Lines:
    """Word hashes of many lines, with sums from which any stretch of a line is hashed at once."""

    def __init__(self, lines: pa.Array):
        self.words, offsets = word_hashes(lines)
        self.start, self.end = offsets[:-1], offsets[1:]
        self.size = np.diff(offsets)
        self.owner = np.repeat(np.arange(len(self.size)), self.size)
        self.place = np.arange(len(self.words)) - self.start[self.owner]
        self.power = powers(max(12, int(self.size.max(initial=1) + 1).bit_length()))

    def _sums(self, place: np.ndarray) -> np.ndarray:
        return np.append(np.uint64(0), np.cumsum(self.words * self.power[place]))

    def hashes(self) -> np.ndarray:
        """Hash of each line's word sequence."""
        ahead = self._sums(self.place + 1)
        return mix(ahead[self.end] - ahead[self.start] + self.size.astype(np.uint64))

    def halves(self) -> np.ndarray:
        """Four keys for each line: its halves as lines of its length are cut, and as those one word shorter are."""
        ahead, back = self._sums(self.place + 1), self._sums(self.size[self.owner] - self.place)
        keys = []
        for size in (self.size, self.size - 1):
            half = size // 2
            salt = size.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
            keys.append(mix((ahead[self.start + half] - ahead[self.start]) * np.uint64(3) + salt))
            keys.append(mix((back[self.end] - back[self.end - (size - half)]) * np.uint64(5) + salt))
        return np.stack(keys, 1)

    def variants(self) -> np.ndarray:
        """For every word, the hash of its line without it."""
        ahead, shifted = self._sums(self.place + 1), self._sums(self.place)
        at = np.arange(len(self.words))
        start, end = self.start[self.owner], self.end[self.owner]
        rest = ahead[at] - ahead[start] + shifted[end] - shifted[at + 1]
        return mix(rest + (self.size[self.owner] - 1).astype(np.uint64))


def _worded_lines(batches: Iterator[pa.RecordBatch], with_halves: bool) -> Iterator[pa.RecordBatch]:
    """Place and hash of every line with words, and the halves of those with at least LEAST_WORDS if asked for."""
    for batch in (some for whole in batches for some in slices(whole, 2)):
        parts = pc.split_pattern(batch.column(2).fill_null(""), "\n")
        count = pc.list_value_length(parts).to_numpy()
        row = np.repeat(np.arange(len(count)), count)
        place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        lines = Lines(parts.flatten())
        worded = np.flatnonzero(lines.size)
        if len(worded):
            rows = pa.array(row[worded])
            columns = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(place[worded], pa.int32()), pa.array(lines.hashes()[worded].view(np.int64))]
            if with_halves:
                long = lines.size[worded] >= LEAST_WORDS
                ends = pa.array(np.append(0, 4 * np.cumsum(long)), pa.int32())
                columns.append(pa.ListArray.from_arrays(ends, pa.array(lines.halves()[worded[long]].ravel().view(np.int64))))
            yield pa.RecordBatch.from_arrays(columns, ["id", "key", "place", "line", "halves"][: len(columns)])


def worded_lines(texts: DataFrame, with_halves: bool = False) -> DataFrame:
    """Every line of ``texts`` (id, key, text) that has words: ``at`` (id, key, place), hash ``line`` and maybe ``halves``.

    Hashing a text again is cheaper than keeping a row for each of its lines on disk.
    """
    schema = f"id {texts.schema['id'].dataType.simpleString()}, key long, place int, line long" + (", halves array<long>" if with_halves else "")
    lines = texts.select("id", "key", "text").mapInArrow(lambda batches: _worded_lines(batches, with_halves), schema)
    return lines.withColumn("at", F.struct("id", "key", "place")).drop("id", "key", "place")


def _neighbourhood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line of column ``places`` as it is (gap -1) and without the word at each gap."""
    for batch in (some for whole in batches for some in slices(whole, 2)):
        texts = [t.split("\n") for t in batch.column(2).to_pylist()]
        chosen = [(i, p) for i, places in enumerate(batch.column(3).to_pylist()) for p in places]
        lines = Lines(pa.array([texts[i][p] for i, p in chosen], pa.string()))
        own = lines.hashes()
        line = np.append(np.arange(len(own)), lines.owner)
        rows = pa.array(np.array([i for i, _ in chosen])[line])
        place = np.array([p for _, p in chosen])[line]
        gap = np.append(np.full(len(own), -1), lines.place)
        keys = np.append(own, lines.variants()).view(np.int64)
        columns = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(place, pa.int32()), pa.array(own[line].view(np.int64)), pa.array(keys), pa.array(gap, pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "key", "place", "line", "variant", "gap"])


def lines_near_earlier_ones(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Hashes of the lines that an earlier, different line is within one word edit of.

    ``texts`` has (id, key, text); ``lines`` has the ``first`` place (id, key, place) of each distinct ``line`` and its ``halves``.
    """
    by_half = lines.select("line", F.explode("halves").alias("half"))
    shared = by_half.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b").select("half")
    suspects = by_half.join(shared, "half").select("line").distinct()
    places = lines.join(suspects, "line").groupBy("first.key").agg(F.min("first.id").alias("id"), F.array_sort(F.collect_list("first.place")).alias("places"))
    held = texts.select("key", "text").join(places, "key").dropDuplicates(["key"]).select("id", "key", "text", "places")
    id_type = texts.schema["id"].dataType.simpleString()
    near = held.mapInArrow(_neighbourhood, f"id {id_type}, key long, place int, line long, variant long, gap int")
    near = saved(near.select("line", "variant", "gap", F.struct("id", "key", "place").alias("first")), "variants")

    # The earliest line of each variant and gap; of a variant, the earliest line that is it and the earliest that becomes it.
    whole = F.col("gap") == -1
    gaps = near.groupBy("variant", "gap").agg(F.min("first").alias("same"), F.count("*").alias("n"))
    variants = gaps.groupBy("variant").agg(
        F.min(F.when(whole, F.col("same"))).alias("itself"), F.min(F.when(~whole, F.col("same"))).alias("longer"), F.sum("n").alias("n")
    )
    met = near.join(variants.where("n > 1").drop("n"), "variant").join(gaps.where((F.col("n") > 1) & ~whole).drop("n"), ["variant", "gap"], "left")
    earlier = F.when(whole, F.col("longer")).otherwise(F.least("itself", "same"))
    return met.where(earlier < F.col("first")).select("line").distinct()


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the lines that repeat an earlier one.

    Lines end at a line feed. The earliest line is that of the smallest id, then of the
    earliest place in its text; null ids come first. A line goes if any earlier line, kept or not, has the same words
    or, where both have at least ``LEAST_WORDS``, differs by one. Words are runs of anything but space and tab to
    carriage return, compared as they are. Lines without words part paragraphs and stay. A null text stays null.
    Rows that repeat an id and a text are one document. Other columns are not read.

    Returns (id, n_lines, n_removed, text).
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("key", F.xxhash64("id", "text"))
    distinct = worded_lines(texts, with_halves=True).groupBy("line").agg(F.min("at").alias("first"), F.first("halves").alias("halves"), F.count("*").alias("n"))
    distinct = saved(distinct, "distinct")
    near = lines_near_earlier_ones(texts, distinct).withColumn("near", F.lit(True))
    repeated = distinct.join(near, "line", "left").where("near or n > 1").select("line", "first", "near", "n")
    total = distinct.agg(F.sum("n")).first()[0] or 1
    gone = join_counted(worded_lines(texts), repeated, "line", "at", total).where(F.col("near") | (F.col("at") != F.col("first")))
    removed = gone.groupBy("at.key").agg(F.collect_set("at.place").alias("removed"))
    parts = F.split("text", "\n", -1)
    kept = F.filter(parts, lambda _, i: ~F.array_contains("removed", i))
    return texts.join(removed, "key", "left").select(
        "id",
        F.when(F.col("text").isNull(), 0).otherwise(F.size(parts)).cast("long").alias("n_lines"),
        F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long").alias("n_removed"),
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
    )


def corpus_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat an earlier line of the corpus."""
    return drop_repeated_lines(read_corpus(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
