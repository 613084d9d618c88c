"""Compression of vectors to short codes by product quantization, with exact integer arithmetic.

A vector is cut into equal parts, and each part is replaced by the number of the nearest entry in the
codebook of its position. Codebooks are refined in rounds: every part is assigned, then each entry moves to the
mean of its parts.

The nearest entry is found by Orchard's search. Every entry has a list of all others, nearest
first. A search scans the list of the best entry so far, and jumps to the list of any entry that improves on it.
Entries that were compared are marked and not compared again. Once the list has only entries more than twice as far
from the best one as the vector is, none of them can be nearer, and the search is over.

Only codebooks and the sums for their entries pass the driver; their size doesn't depend on the table's.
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

LOOK = 8
"""List entries compared in one step."""
TOGETHER = 4096
"""Vectors searched at once; bounds the scratch memory."""


class Codebook:
    """Entries of one part position, with each entry's list of the others."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = ((entries[:, None] - entries) ** 2).sum(2)
        self.near = np.argsort(apart, 1, kind="stable")
        self.apart = np.take_along_axis(apart, self.near, 1)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of every row and its squared distance. Equally near ones go to the lower number."""
        size = len(self.entries)
        best, at = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
        distance = ((x - self.entries[0]) ** 2).sum(1)
        seen = np.zeros((len(x), size), bool)
        seen[:, 0] = True
        rows = np.arange(len(x))
        while len(rows):
            place = np.minimum(at[rows, None] + np.arange(LOOK), size - 1)
            others = self.near[best[rows, None], place]
            within = self.apart[best[rows, None], place] <= 4 * distance[rows, None]
            i, j = np.nonzero(within & ~seen[rows[:, None], others])
            found = np.full(others.shape, np.iinfo(np.int64).max)
            found[i, j] = ((x[rows[i]] - self.entries[others[i, j]]) ** 2).sum(1)
            seen[rows[i], others[i, j]] = True
            least = found.min(1)
            number = np.where(found == least[:, None], others, size).min(1)
            better = (least < distance[rows]) | ((least == distance[rows]) & (number < best[rows]))
            moved = rows[better]
            best[moved], distance[moved], at[moved] = number[better], least[better], 0
            at[rows[~better]] += LOOK
            rows = rows[better | (within[:, -1] & (at[rows] < size))]
        return best, distance


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors of a batch as (row, part, component)."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), parts, -1).astype(np.int64)


def whole_numbers(vectors: DataFrame, scale: int, parts: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Vectors without null, NaN and infinite components, each component as ``floor(scale * x)``."""
    value = F.col(vector_col).cast("array<double>")
    finite = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(finite).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.transform(value, lambda v: F.floor(v * scale)).alias("x"))
    return saved(rows, "whole")


def first_entries(rows: DataFrame, entries: int) -> np.ndarray:
    """The vectors with the smallest ids, ascending."""
    ids = [r["id"] for r in rows.where("id is not null").select("id").orderBy("id").limit(entries).collect()]
    if len(ids) == entries:
        rows = rows.where(F.col("id") <= ids[-1])
    found = rows.orderBy(F.col("id").asc_nulls_last(), "x").limit(entries).select("x").collect()
    return np.array([r["x"] for r in found], np.int64)


def refined(rows: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks after one round: every entry is the mean, rounded down, of the parts nearest to it. Unused entries stay."""
    width = books[0].shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [Codebook(b) for b in books]
        count = np.zeros((len(books), len(books[0])), np.int64)
        total = np.zeros((*count.shape, width), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                x = _parts(batch.column(0).slice(at, TOGETHER), len(books))
                for p, book in enumerate(search):
                    code, _ = book.nearest(x[:, p])
                    count[p] += np.bincount(code, minlength=len(count[p]))
                    np.add.at(total[p], code, x[:, p])
        part, entry = np.nonzero(count)
        columns = [part, entry, count[part, entry], *total[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "entry", "n", *(f"s{i}" for i in range(width))])

    names = ["n", *(f"s{i}" for i in range(width))]
    found = rows.select("x").mapInArrow(sums, ", ".join(f"{c} long" for c in ("part", "entry", *names)))
    out = [b.copy() for b in books]
    for r in found.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in names]).collect():
        out[r["part"]][r["entry"]] = np.array(r[3:], np.int64) // r["n"]
    return out


def compressed(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebooks that decode them.

    Vectors that are null or hold a null, NaN or infinite component are left out. All others must have
    one length that ``parts`` divides, and components whose squared distances fit 64 bits (about 100,000 at the
    default scale); otherwise the job fails. Codebooks start from the vectors with the smallest ids, null ids last, and
    have fewer entries than asked if there are fewer vectors. Repeated rows count as often as they occur.

    Returns (id, label, code, error): the entry of each part, and the squared distance between the vector and its code.
    """
    rows = whole_numbers(vectors, scale, parts, id_col, vector_col, label_col)
    shortest, longest, largest = rows.agg(F.min(F.size("x")), F.max(F.size("x")), F.max(F.greatest(F.array_max("x"), -F.array_min("x")))).first()
    if longest is None:
        return rows.select("id", "label", F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error")), []
    if shortest != longest or longest % parts or not longest:
        raise ValueError(f"vectors of {shortest} to {longest} components cannot be cut into {parts} equal parts")
    if longest * (4 * largest) ** 2 >= 1 << 63:
        raise ValueError(f"components up to {largest / scale:g} are too large for exact distances")
    first = first_entries(rows, entries)
    books = list(np.ascontiguousarray(first.reshape(len(first), parts, -1).swapaxes(0, 1)))
    for _ in range(rounds):
        books = refined(rows, books)

    def encoded(column: pa.Array) -> pa.Array:
        search = [Codebook(b) for b in books]
        codes, errors = [np.zeros((0, parts), np.int32)], [np.zeros(0, np.int64)]
        for at in range(0, len(column), TOGETHER):
            x = _parts(column.slice(at, TOGETHER), parts)
            found = [book.nearest(x[:, p]) for p, book in enumerate(search)]
            codes.append(np.stack([code for code, _ in found], 1).astype(np.int32))
            errors.append(sum(distance for _, distance in found))
        code = pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1) * parts, pa.int32()), pa.array(np.concatenate(codes).ravel()))
        return pa.StructArray.from_arrays([code, pa.array(np.concatenate(errors))], ["code", "error"])

    encode = F.arrow_udf(encoded, "code array<int>, error long")
    return saved(rows.select("id", "label", encode("x").alias("found")).select("id", "label", "found.*"), "codes"), books


def decoded(codes: np.ndarray, books: list[np.ndarray], scale: int = 1024) -> np.ndarray:
    """The vectors that codes, one row each, stand for."""
    return np.concatenate([book[codes[:, p]] for p, book in enumerate(books)], 1) / scale


def compressed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code in four bytes, its error, and the error of all vectors with its label."""
    codes, books = compressed(read_corpus(spark, folder, "embeddings"))
    digest = sha256(",".join(str(c) for book in books for c in book.ravel().tolist()).encode()).hexdigest()
    labels = saved(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label_errors")
    labels = labels.withColumnRenamed("label", "of_label")
    return codes.join(labels, codes["label"].eqNullSafe(labels["of_label"])).select(
        F.col("id").alias("vec_id"),
        F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
