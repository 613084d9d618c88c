"""Raw documents to packed training sequences, in five stages.

Low-quality documents go, then exact copies, then all but one document of each group of
near copies. What is left is mixed to the sources' target weights and packed into
token sequences. Every stage is written as Parquet and read again by the next, so an executor
lost in one stage costs nothing of the stages before. A run that is given a folder to keep its stages in, and
started again with it, goes on after the last finished one.

Rows with null ids, null texts or repeated rows are kept, dropped or merged as the stage's operator says.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import exact_dedup, mixing, ngram_join, packing, quality
from stationlake.llm.common import read_corpus
from stationlake.session import work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learned from the folder's labels, accepts."""
    return quality.keep_good_documents(docs, read_corpus(spark, folder, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar texts."""
    return ngram_join.keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, shuffled; repeated documents are repeated rows."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of token ids with their sequence and offset."""
    packed = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    return packed.withColumnRenamed("id", "doc_id").withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources", mix_sources),
    ("best-fit packing", pack_sequences),
]


FINISHED = "folder string, stage string, path string"
"""Columns of the list of finished stages."""


def run(spark: SparkSession, folder: str, kept: str | None = None) -> DataFrame:
    """Apply all stages to the folder's documents.

    With ``kept``, a folder that outlasts this run, stages that an earlier run over the same ``folder`` finished there
    are read instead of computed. Choose a new one when the documents have changed.
    """
    kept = kept or work_dir(spark, "corpus")
    note = lambda stage, path: spark.createDataFrame([(folder, stage, path)], FINISHED).write.mode("append").parquet(f"{kept}/finished")
    note(None, None)  # so that there is a list to read
    finished = spark.read.schema(FINISHED).parquet(f"{kept}/finished").where((F.col("folder") == folder) & F.col("stage").isNotNull())
    paths = {row["stage"]: row["path"] for row in finished.collect()}
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        if name not in paths:
            paths[name] = f"{kept}/{name.replace(' ', '-')}-{uuid.uuid4().hex[:12]}"
            stage(spark, docs, folder).write.parquet(paths[name])
            note(name, paths[name])
        docs = spark.read.parquet(paths[name])
    return STAGES[-1][1](spark, docs, folder)
