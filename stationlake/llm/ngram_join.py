"""Groups of documents whose sets of 5-word shingles have a Jaccard similarity of at least 0.75.

Candidates come from PartEnum signatures. The domain of shingles is divided by
hash into partitions, as many as a set of the size band has members, and each non-empty
partition of a set is a signature: the hash of its members. Two similar sets of size n
differ in at most n / 3 members, so in at most as many partitions, and agree in all
others. A pair therefore has to share a known number of signatures. Sets near
the lower end of a size band also take part in the band below.

That number is zero where a set fills no more partitions than may differ, as short texts often do.
Two such sets need not agree in any partition, so each also has its least shingles as signatures. As
three quarters of either set are shared, the least shared one is among the first quarter of both.

A signature shared by more than ``SHARED`` sets, such as a common passage, makes no pairs.
It is only subtracted from the number a set has to share. A few sets consist so
largely of common signatures that nothing is left; they are compared with each
other wherever they share one.

Candidates form clusters, and inside a cluster, in blocks of bounded size, the
intersections of all sets are counted exactly from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from stationlake.llm.common import components, read_corpus, row_key, rows_with_keys, saved
from stationlake.llm.repeats import flat, part_count, repeated, rows_by_part
from stationlake.llm.words import mix, run_hashes, sequence_hash, slices, word_hashes

SHINGLE = 5
SHARED = 16
BLOCK = 512
"""Sets of one cluster that are held together when their intersections are counted."""
PART_BYTES = 1 << 23
"""Text behind the signatures that meet at once, which take about three times as much memory."""


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingles of every text, with A-Z as a-z. Fewer than five words are one shingle."""
    words, offsets = word_hashes(column, fold_case=True)
    runs = run_hashes(words, SHINGLE)
    out = []
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if end - begin >= SHINGLE:
            out.append(np.unique(runs[begin : end - SHINGLE + 1]))
        else:
            out.append(np.array([sequence_hash(words[begin:end])] if end > begin else [], np.uint64))
    return out


def signatures(shingles: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Filled partitions and signatures of a sorted set in its own size band and, if it is near the lower end, in the band below."""
    band = len(shingles).bit_length() - 1
    out = []
    for b in [band, band - 1] if 3 * len(shingles) < 4 << band else [band]:
        part = (shingles >> np.uint64(20)) % np.uint64(1 << b)
        order = np.argsort(part, kind="stable")
        part = part[order]
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        found = mix(np.add.reduceat(mix(shingles[order] + np.uint64(1)), first) + np.uint64(b))
        if len(first) <= len(shingles) // 3:
            found = np.append(found, mix(mix(shingles[: len(shingles) // 4 + 1] + np.uint64(2)) + np.uint64(b)))
        out.append((len(first), found))
    return out


def _sets(parts: int, id_type: pa.DataType):
    """One row for every text, and the signatures of each distinct set dealt by hash.

    A set is named by an even number, its hash. That number plus one names it in the band below.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (some for whole in batches for some in slices(whole, 2)):
            sizes, nodes, own, lower, seen = [], [], [], [], {}
            hashes, keys = [], []
            for shingles in shingle_sets(batch.column(2)):
                node = sequence_hash(shingles) & ~1 if len(shingles) else 0
                if node not in seen:
                    # Below three shingles only equal sets are similar.
                    found = signatures(shingles) if len(shingles) > 2 else []
                    seen[node] = [filled for filled, _ in found] + [0] * (2 - len(found))
                    hashes += [f for _, f in found]
                    keys += [np.full(len(f), node + i, np.uint64) for i, (_, f) in enumerate(found)]
                sizes.append(len(shingles))
                nodes.append(node)
                own.append(seen[node][0])
                lower.append(seen[node][1])
            n = batch.num_rows
            nothing = pa.nulls(n, pa.int32()), pa.nulls(n, pa.list_(pa.int32())), pa.nulls(n, pa.list_(pa.int64()))
            values = [pa.array(np.array(nodes, np.uint64).view(np.int64)), *(pa.array(v, pa.int64()) for v in (sizes, own, lower))]
            names = ["id", "key", "node", "size", "own", "lower", "part", "hashes", "keys"]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *values, *nothing], names)
            if hashes:
                hashes, keys = np.concatenate(hashes), np.concatenate(keys).view(np.int64)
                part = (hashes >> np.uint64(32)).astype(np.int64) % parts
                dealt = rows_by_part(part, {"hashes": hashes.astype(np.uint32).view(np.int32), "keys": keys})
                blank = [pa.nulls(dealt.num_rows, t) for t in (id_type, pa.string(), *[pa.int64()] * 4)]
                yield pa.RecordBatch.from_arrays([*blank, *dealt.columns], names)

    return described


def _meet(table: pa.Table) -> pa.Table:
    """Pairs of sets with the number of signatures they share here, and the sets of each common signature."""
    hashes, keys = flat(table, "hashes"), flat(table, "keys")
    order = np.argsort(hashes)
    # Most signatures are of one set alone, and only the others need the memory for what follows.
    order = order[repeated(hashes[order])[0]]
    hashes, keys = hashes[order], keys[order]
    order = np.lexsort((keys, hashes))
    hashes, keys = hashes[order], keys[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (keys[1:] != keys[:-1]))[: len(keys)]
    hashes, keys = hashes[new], keys[new]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    size = np.diff(np.append(first, len(hashes)))
    names, index = np.unique(keys, return_inverse=True)
    pairs = []
    for k in range(2, SHARED + 1):
        members = index[first[size == k][:, None] + np.arange(k)]
        a, b = np.triu_indices(k, 1)
        pairs.append((members[:, a] * len(names) + members[:, b]).ravel())
    pairs, shared = np.unique(np.concatenate(pairs), return_counts=True)
    common = first[size > SHARED]
    part = table["part"][0].as_py()
    # Odd numbers, so that a signature is never taken for a set.
    label = (mix(hashes[common].view(np.uint32).astype(np.uint64) << np.uint64(32) | np.uint64(part)) | np.uint64(1)).view(np.int64)
    groups = pa.array([keys[f : f + s] for f, s in zip(common, size[size > SHARED], strict=True)], pa.list_(pa.int64()))
    n, m = len(pairs), len(common)
    return pa.table({
        "a": pa.array(np.append(names[pairs // max(1, len(names))], label)),
        "b": pa.array(np.append(names[pairs % max(1, len(names))], np.zeros(m, np.int64))),
        "shared": pa.array(np.append(shared, np.zeros(m, np.int64))),
        "common": pa.concat_arrays([pa.nulls(n, pa.list_(pa.int64())), groups]),
    })


def _links(table: pa.Table) -> pa.Table:
    """Links between the sets of one block, as one edge from each set to the first of those it is joined with."""
    _, once = np.unique(table["node"].to_numpy(), return_index=True)
    table = table.take(once)
    nodes = table["node"].to_numpy()
    sets = [s for chunk in table["text"].chunks for s in shingle_sets(chunk)]
    size = np.array([len(s) for s in sets])
    names, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), size)
    shared = count[column] > 1
    number = np.cumsum(count > 1) - 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for low in range(0, int((count > 1).sum()), width):
        begin, end = np.searchsorted(column, (low, low + width))
        has = np.zeros((len(sets), width), np.float32)
        has[row[begin:end], column[begin:end] - low] = 1
        both += has @ has.T
    linked = (4 * both >= 3 * (size[:, None] + size - both)) | np.eye(len(sets), dtype=bool)
    first = np.arange(len(sets))
    while True:
        least = np.where(linked, first, len(sets)).min(1)
        if (least == first).all():
            break
        first = least
    moved = np.flatnonzero(first != np.arange(len(sets)))
    return pa.table({"a": nodes[moved], "b": nodes[first[moved]]})


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with the group of documents it is joined to by links of similarity.

    Similar means that 100 times the intersection is at least 75 times the union. A text
    with fewer than five words is one shingle. Null and empty texts have none and are joined
    to nothing. Repeated rows are in one group. A null id is in its group but never names it,
    unless it is alone. Other columns are not read.

    Returns (id, key, n_shingles, component_id, group): the smallest id of the group; ``key`` is the row key. ``group`` is
    the group's number, also where all its ids are null; texts without words share one.
    """
    texts = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    parts = part_count(texts, part_bytes=PART_BYTES)
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, key string, node long, size long, own long, lower long, part int, hashes array<int>, keys array<long>"
    described = saved(texts.mapInArrow(_sets(parts, to_arrow_type(texts.schema["id"].dataType)), schema), "sets")
    rows = described.where("part is null").select("id", "key", "node", "size", "own", "lower")
    met = described.where("part is not null").select("part", "hashes", "keys").groupBy("part")
    met = saved(met.applyInArrow(_meet, "a long, b long, shared long, common array<long>"), "met")

    # What each set has to share beyond its common signatures; its name tells the band.
    common = met.where("common is not null").select("a", F.explode("common").alias("name"))
    sets = rows.groupBy("node").agg(*[F.first(c).alias(c) for c in ("size", "own", "lower")])
    bands = F.inline(F.array(
        F.struct(F.col("node").alias("name"), F.col("own").alias("signatures")),
        F.struct((F.col("node") + 1).alias("name"), F.col("lower").alias("signatures")),
    ))
    bands = sets.select("size", bands).where("signatures > 0").join(common.groupBy("name").count(), "name", "left")
    slack = F.col("signatures") - F.floor(F.col("size") / 3) - F.coalesce("count", F.lit(0))
    bands = saved(bands.select("name", "size", slack.alias("slack")), "slack")
    of = lambda name: bands.select(F.col("name").alias(name), F.col("size").alias(f"size_{name}"), F.col("slack").alias(f"slack_{name}"))
    pairs = met.where("common is null").groupBy("a", "b").agg(F.sum("shared").alias("shared")).join(of("a"), "a").join(of("b"), "b")
    pairs = pairs.where("4 * least(size_a, size_b) >= 3 * greatest(size_a, size_b) and shared >= greatest(slack_a, slack_b)")
    mostly_common = common.join(bands.where("slack <= 0").select("name"), "name").select(F.col("name").alias("a"), F.col("a").alias("b"))
    even = lambda c: F.col(c).bitwiseAND(F.lit(-2))
    candidates = pairs.select(even("a").alias("a"), even("b").alias("b")).union(mostly_common.select(even("a"), "b"))

    found = components(candidates)
    clusters = found.union(found.select("root", "root").distinct()).toDF("node", "cluster")
    members = rows.groupBy("node").agg(F.min("key").alias("key")).join(clusters, "node")
    sizes = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = members.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    held = texts.select("key", "text").join(members, "key").withColumn("other", other)
    held = held.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    links = held.groupBy("cluster", "low", "high").applyInArrow(_links, "a long, b long")

    joined = rows.join(components(links).withColumnRenamed("root", "group"), "node", "left").withColumn("group", F.coalesce("group", "node"))
    names = joined.groupBy("group").agg(F.min("id").alias("component_id"))
    grouped = joined.join(names, "group").withColumn("component_id", F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("component_id")))
    return grouped.select("id", "key", F.col("size").alias("n_shingles"), "component_id", "group")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of similar documents: the one with the smallest id. Texts without words all stay."""
    found = similar_groups(docs, id_col, text_col)
    alone = F.when(F.col("n_shingles") == 0, F.col("key")).alias("alone")
    chosen = found.groupBy("group", alone).agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first"))
    return rows_with_keys(docs, chosen.select("first.key"), id_col, text_col)


def similar_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id among the documents it is joined to."""
    found = similar_groups(read_corpus(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
