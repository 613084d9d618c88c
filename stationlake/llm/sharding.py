"""Dealing documents to shards on a consistent-hash ring with bounded loads.

The ring has a fixed number of cells. A text's hash names its cell, and each
shard owns many virtual nodes among the cells. A cell belongs to the next
virtual node clockwise whose shard still has room; a shard is full at
``1 + slack`` times the mean load. When a shard is added, only cells next to
its virtual nodes, and those that overflowed, change their place.

Equal texts share a cell and so a shard. Only a text whose copies weigh more than a quarter
of a shard is cut, by document id, into parts as heavy as an ordinary cell. Other texts of its cell
stay together.

The driver sees only sums for cells and parts: at most about twice ``CELLS`` rows, whatever
the size of the corpus.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.llm.common import read_corpus, saved

CELLS = 1 << 16
CROWDED = 64
"""A cell with more than this part of all rows is numbered in pieces, so that no task gets all its rows."""


def ring(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise. A shard's nodes depend on its own number alone."""
    spot = lambda s, v: int.from_bytes(blake2b(f"{s}/{v}".encode(), digest_size=8).digest()) % CELLS
    return sorted((spot(s, v), s) for s in range(shards) for v in range(virtual_nodes))


def place_on_ring(loads: list[tuple[int, int]], shards: int, virtual_nodes: int, slack: float) -> list[int]:
    """The shard of each (cell, load): clockwise from the cell to the first shard with room.

    Heavy loads choose first, so light ones fill what is left. If no shard has
    room for a load, the lightest shard takes it.
    """
    nodes = ring(shards, virtual_nodes)
    room = [sum(load for _, load in loads) / shards * (1 + slack)] * shards
    out = [0] * len(loads)
    for i in sorted(range(len(loads)), key=lambda i: (-loads[i][1], loads[i][0], i)):
        cell, load = loads[i]
        at, seen = bisect_left(nodes, (cell, 0)), set()
        while len(seen) < shards:
            shard = nodes[at % len(nodes)][1]
            if room[shard] >= load:
                break
            seen.add(shard)
            at += 1
        else:
            shard = max(range(shards), key=lambda s: (room[s], -s))
        out[i] = shard
        room[shard] -= load
    return out


def shard_documents(
    docs: DataFrame,
    shards: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
    virtual_nodes: int = 128,
    slack: float = 0.002,
) -> DataFrame:
    """Every row with its shard and its slot there, so that shards have nearly equal bytes.

    A row's size is the UTF-8 length of its text plus 1; a null text counts as
    empty. Null and repeated ids are dealt like any others. Other columns of
    ``docs`` are not read. An empty table gives an empty result.

    Returns (id, size, text_crc32, shard, slot); slots count from 0 without gaps.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = saved(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("place"),
        ).withColumn("cell", F.shiftrightunsigned("place", 48).cast("int")),
        "sized",
    )
    sums = [F.sum("size").alias("load"), F.count("*").alias("n")]
    cells = rows.groupBy("cell").agg(*sums).collect()
    total, count = sum(c["load"] for c in cells), sum(c["n"] for c in cells)
    heavy = lambda r: r["load"] * shards * 4 > total and r["n"] > 1
    of_cells = lambda chosen: rows.join(F.broadcast(spark.createDataFrame([(c,) for c in chosen], "cell int")), "cell", "left_semi")

    spark = docs.sparkSession
    suspects = {c["cell"] for c in cells if heavy(c)}
    # Fewer than four texts a shard can be that heavy.
    limit = F.col("load") * shards * 4 > total
    texts = of_cells(suspects).groupBy("cell", "place").agg(*sums).where(limit & (F.col("n") > 1)).collect() if suspects else []
    pieces = {c["cell"]: -(-c["n"] * CROWDED // count) for c in cells if c["n"] * CROWDED > count}
    cut = spark.createDataFrame([(t["cell"], t["place"], -(-t["load"] * CELLS // total)) for t in texts], "cell int, place long, parts long")
    crowded = spark.createDataFrame(list(pieces.items()), "cell int, pieces long")
    share = lambda name, of: F.pmod(F.xxhash64("id", F.lit(name)), F.col(of))
    rows = rows.join(F.broadcast(cut), ["cell", "place"], "left").join(F.broadcast(crowded), "cell", "left")
    rows = rows.withColumn("part", F.when(F.col("parts").isNull(), 0).otherwise(share("part", "parts") + 1).cast("int"))
    whole = F.col("pieces").isNull() | (F.col("part") > 0)
    rows = rows.withColumn("piece", F.when(whole, 0).otherwise(share("piece", "pieces")).cast("int")).drop("parts", "pieces")

    divided = suspects | set(pieces)
    units = [(c["cell"], 0, 0, c["load"], c["n"]) for c in cells if c["cell"] not in divided]
    if divided:
        units += [tuple(r) for r in of_cells(divided).groupBy("cell", "part", "piece").agg(*sums).collect()]
    loads: dict[tuple[int, int], int] = {}
    for cell, part, _, load, _ in sorted(units):
        loads[cell, part] = loads.get((cell, part), 0) + load
    home = dict(zip(loads, place_on_ring([(cell, load) for (cell, _), load in loads.items()], shards, virtual_nodes, slack), strict=True))
    first, placed = [0] * shards, []
    for cell, part, piece, _, n in sorted(units):
        shard = home[cell, part]
        placed.append((cell, part, piece, shard, first[shard]))
        first[shard] += n
    places = spark.createDataFrame(placed, "cell int, part int, piece int, shard int, first_slot long")
    number = F.row_number().over(Window.partitionBy("cell", "part", "piece").orderBy("place", "id"))
    return (
        rows.withColumn("number", number)
        .join(F.broadcast(places), ["cell", "part", "piece"])
        .select("id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("number") - 1).alias("slot"))
    )


def sharded_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    placed = shard_documents(read_corpus(spark, folder, "documents"))
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
