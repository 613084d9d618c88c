"""Which hashed features of a corpus occur more than once, and in which rows.

Features are dealt to parts by their hash, as arrays rather than a row for each,
and every part is sorted by itself. A feature that is repeated within one batch is known to be
repeated at once: its occurrences are reported directly, dealt by row, and one
witness goes on to meet the other batches. A feature held by a third of all
rows therefore sends its part one entry for each batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_BYTES = 1 << 25
"""Text behind the features of one part."""

DEALT = "part int, hashes array<{hash}>, keys array<long>, places array<int>"


def part_count(texts: DataFrame, text_col: str = "text", part_bytes: int = PART_BYTES) -> int:
    """Parts in proportion to the bytes of all texts."""
    return 1 + (texts.agg(F.sum(F.octet_length(text_col).cast("long"))).first()[0] or 0) // part_bytes


def rows_by_part(part: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each part, with its values of every column as arrays."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    first = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.zeros(0, np.int64)
    offsets = pa.array(np.append(first, len(part)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(values[order])) for values in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(part[first], pa.int32()), *lists], ["part", *columns])


def repeated(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries of a sorted array equal a neighbour, and which begin such a group."""
    same = sorted_values[1:] == sorted_values[:-1]
    after, before = np.append(False, same), np.append(same, False)
    return after | before, before & ~after


def deal_features(part: np.ndarray, hashes: np.ndarray, keys: np.ndarray, places: np.ndarray, parts: int) -> list[pa.RecordBatch]:
    """Send features (named by part and hash) to their parts, and known repeats to the parts of their rows."""
    if not len(hashes):
        return []
    order = np.lexsort((part, hashes)) if hashes.itemsize == 8 else np.argsort(part.astype(np.int64) << 32 | hashes.view(np.uint32), kind="stable")
    named = np.rec.fromarrays([part[order], hashes[order]])
    known, witness = repeated(named)
    row_of = np.flatnonzero(known)
    keys, places = keys[order], places[order]
    single = np.flatnonzero(~known | witness)
    back = np.sort(order[single], kind="stable")
    where = np.empty(len(order), np.int64)
    where[order] = np.arange(len(order))
    back = where[back]  # in reading order, so that a row's key repeats and compresses
    alone = ~witness[back]
    sent = {"hashes": hashes[order][back], "keys": np.where(alone, keys[back], 0), "places": np.where(alone, places[back], -1).astype(np.int32)}
    out = [rows_by_part(part[order][back], sent)]
    if len(row_of):
        found = rows_by_part((keys[row_of] % parts).astype(np.int64), {"keys": keys[row_of], "places": places[row_of]})
        empty = pa.ListArray.from_arrays(pa.array(np.zeros(found.num_rows + 1), pa.int32()), pa.array(np.zeros(0, hashes.dtype)))
        out.append(pa.RecordBatch.from_arrays([found.column(0), empty, found.column(1), found.column(2)], ["part", "hashes", "keys", "places"]))
    return out


def flat(table: pa.Table, name: str) -> np.ndarray:
    """All values of a column of arrays, end to end."""
    return pc.list_flatten(table[name]).to_numpy()


def repeated_places(dealt: DataFrame, parts: int) -> DataFrame:
    """Places of all repeated features, as (key, places) with one row for each row key."""

    def find(table: pa.Table) -> pa.Table:
        """The repeated features of one part, dealt by row key."""
        met = pc.list_value_length(table["hashes"]).to_numpy() > 0
        features, known = table.filter(pa.array(met)), table.filter(pa.array(~met))
        hashes, keys, places = (flat(features, c) for c in ("hashes", "keys", "places"))
        order = np.argsort(hashes, kind="stable")
        hit = order[repeated(hashes[order])[0]] if len(order) else order
        hit = hit[places[hit] >= 0]
        keys, places = np.append(keys[hit], flat(known, "keys")), np.append(places[hit], flat(known, "places"))
        return pa.Table.from_batches([rows_by_part(keys % parts, {"keys": keys, "places": places.astype(np.int32)})])

    def gather(table: pa.Table) -> pa.Table:
        keys, places = flat(table, "keys"), flat(table, "places")
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(keys)), pa.int32()), pa.array(places[order]))
        return pa.table({"key": pa.array(keys[first], pa.int64()), "places": lists})

    found = dealt.groupBy("part").applyInArrow(find, "part int, keys array<long>, places array<int>")
    return found.groupBy("part").applyInArrow(gather, "key long, places array<int>")
