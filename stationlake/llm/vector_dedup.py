"""Near-duplicate vectors of one label, found by exact comparison of neighbouring clusters.

Each vector belongs to the nearest of its label's cluster centres. Two near duplicates may be
in different clusters, but then both lie close to the plane halfway between the two
centres. A vector therefore also visits every cluster, of those before its own, whose plane is
within reach, and no link is lost at a border.

Clusters may have any size. They are compared in pairs of blocks of bounded size,
by cosine in double precision. A pair of blocks gives for each vector the number of its links and
one vector it is joined to, not a row for each link.

``audit_recall`` compares the result with brute force.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.llm.common import components, read_corpus, saved
from stationlake.llm.repeats import flat

CLUSTER = 1500
"""Vectors of an ordinary cluster."""
BLOCK = 4096
"""Vectors of one cluster that are held together when they are compared."""
TILE = 512
SAMPLE = 20_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def centres(sample: pd.DataFrame, counts: dict[int, int]) -> dict[int, np.ndarray]:
    """Cluster centres of every label by k-means on a sample, as many as its vectors need."""
    random, out = np.random.default_rng(3), {}
    for label, rows in sample.groupby("label"):
        x = _unit(np.stack(rows["vector"].to_numpy()))
        k = min(len(x), -(-counts[label] // CLUSTER))
        c = x[random.choice(len(x), k, replace=False)]
        for _ in range(8 if k > 1 else 0):
            near = np.argmax(x @ c.T, 1)
            for i in range(k):
                if (near == i).any():
                    c[i] = x[near == i].mean(0)
            c = c / np.maximum(1e-12, np.linalg.norm(c, axis=1, keepdims=True))
        out[int(label)] = c
    return out


def first_joined(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and each column of a matrix of links, the first row it is joined to, directly or through others; -1 without links."""
    rows, columns = (np.full(n, -1) for n in linked.shape)
    for start in np.flatnonzero(linked.any(1)).tolist():
        new = np.array([start]) if rows[start] < 0 else np.zeros(0, int)
        while len(new):
            rows[new] = start
            reached = np.flatnonzero(linked[new].any(0) & (columns < 0))
            columns[reached] = start
            new = np.flatnonzero(linked[:, reached].any(1) & (rows < 0))
    return rows, columns


def compare_blocks(table: pa.Table, least: float) -> pa.Table:
    """Links between two blocks, or inside one: for each linked vector their number, with copies, and a vector it is joined to."""
    node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
    x = _unit(flat(table, "vector").reshape(len(node), -1))
    same = table["low"][0].as_py() == table["high"][0].as_py()
    a = np.flatnonzero(pc.equal(table["block"], table["low"]).to_numpy())
    b = a if same else np.flatnonzero(pc.equal(table["block"], table["high"]).to_numpy())
    linked = np.zeros((len(a), len(b)), bool)
    for i in range(0, len(a), TILE):
        linked[i : i + TILE] = x[a[i : i + TILE]] @ x[b].T >= least
    if same:
        np.fill_diagonal(linked, False)
    links = np.zeros(len(node), np.int64)
    for i in range(0, len(a), TILE):
        tile = linked[i : i + TILE]
        links[a[i : i + TILE]] = tile @ copies[b].astype(float)
        if not same:
            links[b] += (copies[a[i : i + TILE]].astype(float) @ tile).astype(np.int64)
    if same:
        np.fill_diagonal(linked, links[a] > 0)  # a vector's row and column are joined
    rows, columns = first_joined(linked)
    first = np.full(len(node), -1)
    first[b] = columns
    first[a] = rows
    hit = np.flatnonzero(links)
    return pa.table({"node": node[hit], "first": node[a[first[hit]]], "links": links[hit]})


def near_duplicates(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Every vector with the number of its near duplicates and its group.

    Vectors are compared only when labels are equal and not null, and only those of equal length can be
    near. Vectors that are null, zero, or hold a null, NaN or infinity have no links. Equal
    vectors are searched once and counted as often as they occur. Rows that repeat an
    id count as vectors of their own. Other columns are not read.

    Returns (id, n_links, component_id, kept): the smallest id of the group, and whether it is this row's.
    """
    value = F.col(vector_col).cast("array<double>")
    finite = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = finite & F.exists(value, lambda v: v != 0) & F.col(label_col).isNotNull()
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"), value.alias("vector"), F.coalesce(usable, F.lit(False)).alias("usable"))
    rows = saved(rows.withColumn("node", F.when(F.col("usable"), F.xxhash64("label", "vector"))), "vectors")
    nodes = rows.where("usable").groupBy("node").agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"))
    nodes = saved(nodes.withColumn("size", F.size("vector")), "nodes")

    # Each label's vectors of one length are searched by themselves; their number stands for the label from here on.
    spaces = [tuple(r) for r in nodes.groupBy("label", "size").count().orderBy("label", "size").collect()]
    counts = {i: count for i, (_, _, count) in enumerate(spaces)}
    if not counts:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    numbers = vectors.sparkSession.createDataFrame([(label, size, i) for i, (label, size, _) in enumerate(spaces)], "label int, size int, space int")
    nodes = nodes.join(F.broadcast(numbers), ["label", "size"]).drop("label", "size").withColumnRenamed("space", "label")
    sample = nodes.withColumn("turn", F.row_number().over(Window.partitionBy("label", F.pmod("node", F.lit(64))).orderBy("node")))
    centre = centres(sample.where(F.col("turn") <= SAMPLE // 64 // len(counts) + 1).select("label", "vector").toPandas(), counts)

    reach = np.sqrt(max(0.0, 2 - 2 * least))  # distance of two unit vectors with that cosine

    @F.arrow_udf("array<int>")
    def clusters(label: pa.Array, vector: pa.Array) -> pa.Array:
        out = []
        for i, v in zip(label.to_pylist(), vector, strict=True):
            v = v.values.to_numpy()
            near = centre[i] @ (v / np.linalg.norm(v))
            home = int(np.argmax(near))
            apart = np.sqrt(np.maximum(0, 2 - 2 * centre[i][:home] @ centre[i][home]))  # the centres have length 1
            visited = np.flatnonzero(near[home] - near[:home] <= reach * apart + 1e-7)
            out.append(np.append(home, visited))
        return pa.array(out, pa.list_(pa.int32()))

    dealt = nodes.select("node", "label", "vector", "copies", F.posexplode(clusters("label", "vector")).alias("rank", "cluster"))
    dealt = saved(dealt.withColumn("home", F.col("rank") == 0).drop("rank"), "clusters")

    # A cluster's own blocks come first. They meet each other and those of its visitors, who do not meet each other here.
    blocks = lambda rows: F.ceil(F.count_if(rows) / BLOCK)
    sizes = dealt.groupBy("label", "cluster").agg(blocks(F.col("home")).alias("own"), blocks(~F.col("home")).alias("visiting"))
    held = dealt.join(sizes.where("own > 0"), ["label", "cluster"])
    held = held.withColumn("block", F.when(F.col("home"), F.pmod(F.xxhash64("node"), "own")).otherwise(F.col("own") + F.pmod(F.xxhash64("node"), "visiting")))
    last = F.when(F.col("home"), F.col("own") + F.col("visiting")).otherwise(F.col("own")) - 1
    held = held.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    held = held.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    held = held.select("label", "cluster", "low", "high", "block", "node", "copies", "vector")
    met = held.groupBy("label", "cluster", "low", "high").applyInArrow(lambda table: compare_blocks(table, least), "node long, first long, links long")
    met = saved(met, "links")

    others = met.groupBy("node").agg(F.sum("links").alias("others"))
    links = met.select(F.col("node").alias("a"), F.col("first").alias("b"))
    own = nodes.select("node", "copies")
    found = rows.join(own, "node", "left").join(others, "node", "left").join(components(links), "node", "left")
    found = found.withColumn("group", F.coalesce("root", "node"))
    names = found.where("group is not null").groupBy("group").agg(F.min("id").alias("component_id"))
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("others", F.lit(0))
    return (
        found.join(names, "group", "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
        .select("id", n_links.cast("long").alias("n_links"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def audit_recall(vectors: DataFrame, found: DataFrame, queries: Column, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> float:
    """Share of the links of the chosen query vectors that ``near_duplicates`` found, measured by brute force.

    The query set is sent to every task and compared with all vectors, so choose a bounded one.
    """
    asked = vectors.where(queries).where(F.col(label_col).isNotNull()).select(id_col, vector_col, label_col).toPandas()
    asked = asked[[v is not None and np.isfinite(np.array(v, float)).all() and np.any(v) for v in asked[vector_col]]]
    ids, labels = asked[id_col].to_numpy(), asked[label_col].to_numpy()
    if not len(ids):
        return 1.0
    x = _unit(np.stack(asked[vector_col].to_numpy()).astype(float))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            good = [v is not None and len(v) == x.shape[1] and np.isfinite(np.array(v, float)).all() and bool(np.any(v)) for v in batch[vector_col]]
            batch = batch[good]
            if len(batch):
                y = _unit(np.stack(batch[vector_col].to_numpy()).astype(float))
                hit = (x @ y.T >= least) & (labels[:, None] == batch[label_col].to_numpy()) & (ids[:, None] != batch[id_col].to_numpy())
                yield pd.DataFrame({"id": ids, "true_links": hit.sum(1)})

    true = vectors.select(id_col, vector_col, label_col).mapInPandas(compare, "id long, true_links long").groupBy("id").agg(F.sum("true_links").alias("true_links"))
    row = true.join(found.select("id", "n_links"), "id").agg(F.sum(F.least("true_links", "n_links")), F.sum("true_links")).first()
    return 1.0 if not row[1] else row[0] / row[1]


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding of the corpus with the number of its near duplicates and its group."""
    return near_duplicates(read_corpus(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")
