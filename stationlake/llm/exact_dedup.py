"""Exact deduplication of documents, with very frequent texts split off before the shuffle.

A Misra-Gries summary (Spark's frequent-items aggregate) names the few digests
that may hold a large share of the rows. They are counted exactly, and their
winners, at most ``1 / support`` rows, are broadcast: copies of a frequent text
are resolved where they are read. All other digests are grouped by an ordinary
shuffle, in which no digest has more than about ``support`` of the rows.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.common import read_corpus, row_key, rows_with_keys, saved


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = 0.01) -> DataFrame:
    """For every row: the group of equal texts it is in, and whether it stays.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. The largest id of a group stays. Rows that repeat an id and a text
    are copies as well, and exactly one of them stays; a null id loses to any other.
    Other columns of ``docs`` are not read.

    Returns (id, keep_id, group_size, kept, text_sha256, key); ``key`` is the row key.
    """
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), ascii_uppercase, ascii_lowercase)
    digests = saved(
        docs.select(
            F.col(id_col).alias("id"),
            F.sha2(text, 256).alias("digest"),
            row_key(id_col, text_col).alias("key"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    winner = [F.max(F.struct("id", "row")).alias("best"), F.count("*").alias("group_size")]
    frequent = digests.stat.freqItems(["digest"], support).select(F.explode("digest_freqItems").alias("digest"))
    heavy = saved(digests.join(F.broadcast(frequent), "digest").groupBy("digest").agg(*winner), "frequent")
    light = digests.join(F.broadcast(heavy), "digest", "left_anti")
    resolved = digests.join(F.broadcast(heavy), "digest").unionByName(
        light.join(light.groupBy("digest").agg(*winner), "digest")
    )
    return resolved.select(
        "id",
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
        "key",
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in :func:`exact_copies`."""
    return rows_with_keys(docs, exact_copies(docs, id_col, text_col).where("kept"), id_col, text_col)


def exact_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus with its group of equal texts and the id that stays."""
    found = exact_copies(read_corpus(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")
