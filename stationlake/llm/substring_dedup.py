"""Removal of word sequences that occur more than once in a corpus.

Hashing every window of ``length`` words would move several times the corpus.
Instead, short windows are hashed at the positions of a difference cover only:
modulo the period, any two positions have a common shift that leads both into the
cover. So two equal long windows always share an anchor at the same place in
each, although only 5 positions of 21 are hashed. Around the anchors that occur
more than once, all long windows are then hashed and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.common import read_corpus, saved
from stationlake.llm.repeats import DEALT, deal_features, part_count, repeated_places
from stationlake.llm.words import mix, run_hashes, slices, word_hashes

PERIOD = 21
COVER = (0, 1, 4, 14, 16)
"""Every difference modulo the period is a difference of two of these."""


def _owners(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word: its text, its place there, and the words from it to the text's end."""
    size = np.diff(offsets)
    owner = np.repeat(np.arange(len(size)), size)
    place = np.arange(offsets[-1]) - offsets[:-1][owner]
    return owner, place, size[owner] - place


def _anchors(length: int, parts: int):
    covered = np.isin(np.arange(PERIOD), COVER)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (some for whole in batches for some in slices(whole, 1)):
            words, offsets = word_hashes(batch.column(1))
            owner, place, left = _owners(offsets)
            short = length - PERIOD + 1
            at = np.flatnonzero(covered[place % PERIOD] & (left >= short) & (place + left >= length))
            hashes = run_hashes(words, short)[at]
            part = (hashes >> np.uint64(32)).astype(np.int64) % parts
            keys = batch.column(0).to_numpy()[owner[at]]
            yield from deal_features(part, hashes.astype(np.uint32).view(np.int32), keys, place[at].astype(np.int32), parts)

    return hashed


def _windows(length: int, parts: int):
    """Hashes of the long windows that hold a repeated anchor."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (some for whole in batches for some in slices(whole, 1)):
            words, offsets = word_hashes(batch.column(1))
            owner, place, left = _owners(offsets)
            anchors = batch.column(2)
            begin = np.repeat(offsets[:-1], pc.list_value_length(anchors).to_numpy())
            anchor = pc.list_flatten(anchors).to_numpy() + begin
            # A window that starts up to a period before an anchor holds it whole.
            edge = np.zeros(len(words) + 1, np.int32)
            np.add.at(edge, np.maximum(anchor - (PERIOD - 1), begin), 1)
            np.add.at(edge, anchor + 1, -1)
            at = np.flatnonzero((np.cumsum(edge[:-1]) > 0) & (left >= length))
            # The part comes from a second hash, so equality rests on more than 64 bits.
            part = (run_hashes(mix(words), length)[at] >> np.uint64(32)).astype(np.int64) % parts
            keys = batch.column(0).to_numpy()[owner[at]]
            yield from deal_features(part, run_hashes(words, length)[at].view(np.int64), keys, place[at].astype(np.int32), parts)

    return hashed


def _keep(text: str, starts: np.ndarray | None, length: int, digest: bool) -> tuple[int, int, str]:
    words = text.encode().split()
    removed = 0
    if starts is not None and len(starts):
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, starts, 1)
        np.add.at(edge, starts + length, -1)
        stays = np.cumsum(edge[:-1]) == 0
        removed = len(words) - int(stays.sum())
        words = [w for w, s in zip(words, stays.tolist(), strict=True) if s]
    kept = b" ".join(words)
    return len(words) + removed, removed, sha256(kept).hexdigest() if digest else kept.decode()


RESULT = ["id", "n_words", "n_removed", "kept"]


def remove_repeats(docs: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text", digest: bool = False) -> DataFrame:
    """Every row's text without the words in any window of ``length`` words that also starts elsewhere.

    All occurrences go, the first one too, and another place in the same text counts. Words are
    runs of anything but space and tab to carriage return, compared as they
    are. Texts shorter than a window, empty and null texts lose nothing. Rows
    repeated as a whole are repeats of each other. Other columns are not read.

    Returns (id, n_words, n_removed, kept): ``kept`` is the remaining words joined by one space,
    or with ``digest`` the SHA-256 of that, which spares moving the texts.
    """
    if length <= PERIOD:
        raise ValueError(f"length must be over {PERIOD}")
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("id", "text"))
    parts = part_count(docs)
    id_type = docs.schema["id"].dataType.simpleString()

    anchors = docs.select("key", "text").mapInArrow(_anchors(length, parts), DEALT.format(hash="int"))
    marked = docs.join(repeated_places(anchors, parts), "key", "left").select("id", "key", "text", "places")

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finish the texts without a repeated anchor; pass the others on."""
        for batch in batches:
            clean = batch.column(3).is_null().to_numpy(zero_copy_only=False)
            done = [_keep(t.as_py(), None, length, digest) if c else (None, None, None) for t, c in zip(batch.column(2), clean, strict=True)]
            n_words, n_removed, kept = zip(*done, strict=True) if done else ((), (), ())
            text = pc.if_else(pa.array(clean), pa.scalar(None, batch.column(2).type), batch.column(2))
            values = [batch.column(0), batch.column(1), text, batch.column(3), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(values, ["id", "key", "text", "places", *RESULT[1:]])

    schema = f"id {id_type}, key long, text string, places array<int>, n_words long, n_removed long, kept string"
    settled = saved(marked.mapInArrow(settle, schema), "settled")

    suspects = settled.where(F.col("places").isNotNull())
    windows = suspects.select("key", "text", "places").mapInArrow(_windows(length, 2 * parts), DEALT.format(hash="long"))
    starts = repeated_places(windows, 2 * parts).withColumnRenamed("places", "starts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [
                _keep(t.as_py(), s.values.to_numpy() if s.is_valid else None, length, digest)
                for t, s in zip(batch.column(1), batch.column(2), strict=True)
            ]
            n_words, n_removed, kept = zip(*done, strict=True) if done else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())], RESULT)

    finished = suspects.join(starts, "key", "left").select("id", "text", "starts").mapInArrow(cut, f"id {id_type}, n_words long, n_removed long, kept string")
    return settled.where(F.col("places").isNull()).select(*RESULT).unionByName(finished)


def corpus_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document loses to repeated 35-word windows, and a digest of what it keeps."""
    kept = remove_repeats(read_corpus(spark, folder, "documents"), digest=True)
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.col("kept").alias("kept_sha256"))
