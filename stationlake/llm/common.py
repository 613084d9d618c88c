"""Steps shared by the corpus operators: saved intermediate tables, row keys, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.session import work_dir
from stationlake.sources.tables import table_path


HEAVY = 64
"""A key with more than this part of all rows is spread over several partitions."""
EDGES = "u long, v long"
MERGED = 1 << 20
"""Edges that a task gathers before it merges them."""


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A corpus table (documents, labels, embeddings) of a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared working folder and read it back.

    Later steps read files that outlive any executor, so nothing before this
    point runs again, and values such as row numbers stay as they are.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_key(id_col: str, text_col: str) -> Column:
    """Text key of a row: its id (absent when null) and its text. Rows equal in both are one document."""
    return F.concat_ws(":", F.col(id_col).cast("string"), F.hex(F.xxhash64(F.col(text_col))))


def rows_with_keys(docs: DataFrame, keys: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` whose row key is in ``keys`` (column ``key``), one row for each key."""
    name = free_name(docs, "row_key")
    keyed = docs.withColumn(name, row_key(id_col, text_col))
    return keyed.join(keys.select(F.col("key").alias(name)), name).dropDuplicates([name]).select(*docs.columns)


def join_counted(rows: DataFrame, keyed: DataFrame, key: str, spread_by: str, total: int) -> DataFrame:
    """``rows`` joined to ``keyed``, which has one row for each key, and in ``n`` how many of the ``total`` rows have it.

    The rows of a key with more than one in HEAVY of them are dealt over several partitions by ``spread_by``, each
    with a copy of the key's row. There are fewer than HEAVY such keys, so their list may be broadcast.
    """
    is_heavy = F.col("n") * HEAVY > total
    pieces = F.when(is_heavy, F.ceil(F.col("n") * HEAVY / total)).otherwise(1)
    rows = rows.join(F.broadcast(keyed.where(is_heavy).select(key, pieces.alias("pieces"))), key, "left")
    rows = rows.withColumn("piece", F.coalesce(F.pmod(F.xxhash64(spread_by), "pieces"), F.lit(0))).drop("pieces")
    keyed = keyed.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1))).drop("n")
    return rows.join(keyed, [key, "piece"]).drop("piece")


def stars(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that join the same nodes as (u, v) do: one from each node to the least of its component, which has none itself."""
    names, index = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = index[: len(u)], index[len(u) :]
    root = np.arange(len(names))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    moved = np.flatnonzero(root != np.arange(len(names)))
    return names[moved], names[root[moved]]


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges of one task as stars. Waiting edges are merged whenever they are as many as the stars so far."""
    u, v, waiting, count = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0
    for batch in batches:
        waiting.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
        count += batch.num_rows
        if count > max(MERGED, len(u)):
            u, v = stars(*(np.concatenate(c) for c in zip((u, v), *waiting, strict=True)))
            waiting, count = [], 0
    u, v = stars(*(np.concatenate(c) for c in zip((u, v), *waiting, strict=True)))
    for at in range(0, len(u), MERGED):
        yield pa.RecordBatch.from_arrays([pa.array(u[at : at + MERGED]), pa.array(v[at : at + MERGED])], ["u", "v"])


def components(edges: DataFrame) -> DataFrame:
    """Connected components of a graph given by long columns ``a`` and ``b``.

    Returns (node, root) for every node that has an edge to another one, and
    root is the smallest node of its component, which has no row itself.

    Every edge leads from a node to a smaller one. In turn, edges move on to the least node that their end leads to, and the
    edges that leave one node meet in a task, which merges all that they join. Tasks merge their edges before they send
    them as well, so a node gets at most one edge from each task, however many it has. The work ends when every
    node leads to one other, which leads nowhere.
    """
    merged = lambda edges: saved(edges.mapInArrow(_contracted, EDGES).repartition("u").mapInArrow(_contracted, EDGES), "edges")
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    # Saved first: where Python finds the edges, a task would need a second Python worker to merge them.
    edges = merged(saved(edges, "links"))
    while True:
        ends = F.inline(F.array(
            F.struct(F.col("u").alias("end"), F.col("v").alias("least"), F.lit(1).alias("leaves"), F.lit(0).alias("arrives")),
            F.struct(F.col("v").alias("end"), F.lit(None).cast("long").alias("least"), F.lit(0).alias("leaves"), F.lit(1).alias("arrives")),
        ))
        ends = edges.select(ends).groupBy("end").agg(F.min("least").alias("least"), F.sum("leaves").alias("leaves"), F.max("arrives").alias("arrives"))
        unsettled = saved(ends.where("leaves + arrives > 1 and leaves > 0").select("end", "least"), "unsettled")
        if unsettled.isEmpty():
            return edges.toDF("node", "root")
        moved = edges.join(unsettled, edges["v"] == unsettled["end"], "left")
        edges = merged(moved.select("u", F.coalesce("least", "v").alias("v")))
