"""A Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs to it.

The rows of each group (a source, say) form a tree, and the groups' roots form one more.
Every level of all trees is one table. A node finds its siblings by joining the
level with itself on computed places: its own place shifted within its run of
``fan_out`` nodes. The node in slot zero, which then knows its whole run, emits the parent.
Proofs go back down level by level, so each node is joined to its parent only once.

A level has a third of the rows of the one below it, and no tree, however large its group,
is handled by one task. Digests are SHA-256 in lowercase hex, of the concatenated inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.llm.common import saved

WITHIN = (1 << 33) - 1
"""The bits of ``monotonically_increasing_id`` that count rows inside a partition."""
PATH = "array<struct<before:string,after:string>>"


def record_digest(*values: Column) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and itself, or ``-`` for null."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with their place ``at`` from 0 in their tree, and the tree's size ``n``.

    Rows are sorted across all partitions, so a tree may span any number of them.
    Only the sizes of trees within partitions are added up afterwards.
    """
    rows = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    rows = saved(rows.withColumn("line", F.monotonically_increasing_id()), "sorted")
    rows = rows.withColumns({"block": F.shiftright("line", 33), "line": F.col("line").bitwiseAND(F.lit(WITHIN))})
    blocks = rows.groupBy(tree, "block").agg(F.min("line").alias("first"), F.count("*").alias("count"))
    all_of_tree = Window.partitionBy(tree)
    earlier = F.sum("count").over(all_of_tree.orderBy("block")) - F.col("count")
    blocks = blocks.select(tree, "block", (earlier - F.col("first")).alias("shift"), F.sum("count").over(all_of_tree).alias("n"))
    return rows.join(saved(blocks, "blocks"), [tree, "block"]).withColumn("at", F.col("line") + F.col("shift")).drop("line", "block", "shift")


def climb(nodes: DataFrame, fan_out: int) -> list[DataFrame]:
    """All levels of the trees, leaves first, each node with its siblings' digests ``before`` and ``after`` its own.

    ``nodes`` has (tree, at, n, digest); other columns stay with the leaves. A tree
    ends at the level where it has one node.
    """
    size, levels = nodes.agg(F.max("n")).first()[0] or 0, []
    while size:
        slot, joined, siblings = F.col("at") % fan_out, nodes, []
        for k in range(1, fan_out):
            other = nodes.select("tree", F.col("at").alias(f"at_{k}"), F.col("digest").alias(f"digest_{k}"))
            place = (slot + k) % fan_out
            joined = joined.withColumn(f"at_{k}", F.col("at") - slot + place).join(other, ["tree", f"at_{k}"], "left")
            siblings.append(F.struct(place.alias("slot"), F.col(f"digest_{k}").alias("digest")))
        run = F.array_sort(F.array(*siblings))
        some = lambda keep, run=run: F.array_join(F.transform(F.filter(run, keep), lambda s: s["digest"]), "")
        joined = joined.withColumns({"before": some(lambda s: s["slot"] < F.col("at") % fan_out), "after": some(lambda s: s["slot"] > F.col("at") % fan_out)})
        level = saved(joined.select(*nodes.columns, "before", "after"), "level")
        levels.append(level)
        if size == 1:
            break
        nodes = level.where((F.col("n") > 1) & (slot == 0)).select(
            "tree",
            F.floor(F.col("at") / fan_out).alias("at"),
            F.ceil(F.col("n") / fan_out).alias("n"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest"),
        )
        size = -(-size // fan_out)
    return levels


def descend(levels: list[DataFrame], roots: DataFrame, fan_out: int) -> DataFrame:
    """The leaves with ``path``, the siblings on their way up, and the digest ``top`` of their tree's root.

    ``roots`` has (tree, path): what follows above the root of each tree. It stands for the parent of that root.
    """
    over_root = roots.select("tree", F.lit(-1).cast("long").alias("parent"), F.col("path").alias("rest"), F.lit(None).cast("string").alias("above"))
    over, paths = over_root, None
    for level in reversed(levels):
        is_root = F.col("n") == 1
        level = level.withColumn("parent", F.when(is_root, -1).otherwise(F.floor(F.col("at") / fan_out)))
        siblings = F.when(is_root, F.array().cast(PATH)).otherwise(F.array(F.struct("before", "after")))
        paths = level.join(over, ["tree", "parent"]).withColumns({"path": F.concat(siblings, "rest"), "top": F.coalesce("above", "digest")})
        over = over_root.union(paths.select("tree", "at", "path", "top"))
    return paths


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to."""
    return F.aggregate(path, digest, lambda own, level: F.sha2(F.concat(level["before"], own, level["after"]), 256))


def proven_rows(
    rows: DataFrame, recorded: Column, received: Column, id_col: str = "doc_id", group_col: str = "source", fan_out: int = 3
) -> DataFrame:
    """The manifest of ``rows`` with every row checked against it.

    ``recorded`` is the digest of a row as the manifest has it, and ``received`` that of
    the row as it is now, both usually from :func:`record_digest`. Leaves ascend by id in their group, null ids
    first. Rows that repeat an id are ordered by digest, and equal rows have leaves of their own.
    Groups ascend bytewise, null first. Other columns are not read. An empty table has no root and gives no rows.

    Returns (id, leaf, subroot, root, path, folded_root, verified). ``path`` has for each level
    the siblings' digests before and after the node, from the leaf to the root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(F.col(id_col).alias("id"), tree.alias("tree"), recorded.alias("digest"), received.alias("received"))
    leaves = saved(leaves.withColumn("copy", F.monotonically_increasing_id()), "leaves")
    levels = climb(numbered(leaves, "tree", "id", "digest", "copy").drop("copy"), fan_out)
    if not levels:
        return leaves.select(
            "id", F.col("digest").alias("leaf"), F.col("digest").alias("subroot"), F.col("digest").alias("root"),
            F.array().cast(PATH).alias("path"),
            F.col("received").alias("folded_root"), F.lit(False).alias("verified"),
        )
    subroots = [level.where("n = 1").select("digest", F.col("tree").alias("name"), F.lit("").alias("tree")) for level in levels]
    for more in subroots[1:]:
        subroots[0] = subroots[0].union(more)
    upper = climb(numbered(subroots[0], "tree", "name"), fan_out)
    root = upper[-1].first()["digest"]
    start = upper[-1].select("tree", F.array().cast(PATH).alias("path"))
    roots = saved(descend(upper, start, fan_out).select(F.col("name").alias("tree"), "path"), "subroots")
    found = descend(levels, roots, fan_out).withColumn("folded_root", folded(F.col("received"), F.col("path")))
    return found.select(
        "id", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), F.lit(root).alias("root"), "path", "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )


def checked_documents(docs: DataFrame, received_text: str) -> DataFrame:
    """Every document's proof, checked against the text in column ``received_text``.

    ``proof_sha256`` is the digest of the siblings from the leaf to the root, left to right.
    """
    digest = lambda text: record_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)])
    found = proven_rows(docs, digest("text"), digest(received_text))
    siblings = F.array_join(F.transform("path", lambda level: F.concat(level["before"], level["after"])), "")
    return found.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified"
    )
