"""Mixing sources to target weights, in shards that each hold exact shares of every source.

The documents of a source are dealt by hash into blocks of about
``block_words`` words. A source's target decides how many of its blocks the mix
draws: whole passes over the source, then a part of one more pass in a permuted
order. A splitting tree hands these draws to the output shards: each node
halves its range of shards and splits the source quotas as a draw without
replacement would (a multivariate hypergeometric draw), so every shard gets an
exact quota of blocks from each source. A shard takes the next blocks
of each source's permuted order, and its documents are shuffled within the shard.

Only counts of blocks for each source and shard meet in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.llm.common import free_name, read_corpus, row_key, saved

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, max_repeats: int) -> DataFrame:
    """Target words of each source (columns ``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` of all words by them. No target exceeds ``max_repeats`` times its
    source; what is over goes to the others by weight. Sources are filled in
    the order in which a rising water level reaches their limits.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    limit = F.col("source_size") * float(max_repeats)
    by_limit = Window.orderBy("level", "source_no")
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everywhere = Window.partitionBy()
    return (
        sources.withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", turn[F.col("source_no") % len(weights)])
        .withColumn("limit", limit)
        .withColumn("level", F.col("limit") / F.col("weight"))
        .withColumn("rest", F.sum("source_size").over(everywhere) * share - full)
        .withColumn("water", F.col("rest") / open_weight)
        .withColumn("water", F.max(F.when(F.col("level") > F.col("water"), F.col("water"))).over(everywhere))
        .withColumn("target", F.least("limit", F.coalesce(F.col("water") * F.col("weight"), F.col("limit"))))
        .select("source", "source_no", "source_size", "target")
    )


def _chance(seed: int, *cols: Column) -> Column:
    """A repeatable number in [0, 1) for each combination of values."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 52)) / float(1 << 52)


def _left_quotas(seed: int) -> Column:
    """How many of each source's draws go to the left half of a node.

    Draw after draw is taken with the chance (still needed) / (still left),
    which makes every choice of ``need`` draws equally likely.
    """

    def source(state: Column, count: Column) -> Column:
        def draw(s: Column, _: Column) -> Column:
            take = _chance(seed, F.col("low"), F.col("high"), s["left"]) * s["left"] < s["need"]
            hit = F.when(take, F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))
            return F.struct((s["need"] - hit).alias("need"), (s["left"] - 1).alias("left"), (s["got"] + hit).alias("got"))

        start = F.struct(state["need"].alias("need"), state["left"].alias("left"), F.lit(0).cast("long").alias("got"))
        draws = F.when(count > 0, F.sequence(F.lit(1).cast("long"), count)).otherwise(F.array().cast("array<bigint>"))
        end = F.aggregate(draws, start, draw)
        return F.struct(end["need"].alias("need"), end["left"].alias("left"), F.concat(state["got"], F.array(end["got"])).alias("got"))

    start = F.struct(F.col("need"), F.col("total").alias("left"), F.array().cast("array<bigint>").alias("got"))
    return F.aggregate("quotas", start, source)["got"]


def shard_quotas(draws: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split the draws of each source (``source_no``, ``draws``) among shards by the splitting tree.

    Returns one row for each source with ``ends``: for every shard, how many of
    the source's draws go to it and to the shards before it.
    """
    ordered = F.array_sort(F.collect_list(F.struct("source_no", "draws")))
    nodes = draws.agg(ordered.alias("all")).select(
        F.lit(0).alias("low"), F.lit(shards).alias("high"),
        F.col("all.source_no").alias("sources"), F.col("all.draws").alias("quotas"),
    )
    for _ in range((shards - 1).bit_length()):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, b: a + b)
        middle = ((F.col("low") + F.col("high")) / 2).cast("int")
        nodes = nodes.withColumn("total", total).withColumn("middle", middle)
        need = F.floor(F.col("total") * (F.col("middle") - F.col("low")) / (F.col("high") - F.col("low"))).cast("long")
        nodes = nodes.withColumn("need", need).withColumn("left_quotas", _left_quotas(seed))
        right = F.zip_with("quotas", "left_quotas", lambda q, t: q - t)
        half = lambda a, b, q: F.struct(F.col(a).alias("low"), F.col(b).alias("high"), q.alias("quotas"))
        halves = F.array(half("low", "middle", F.col("left_quotas")), half("middle", "high", right))
        nodes = nodes.select("sources", F.explode(halves).alias("half")).select("sources", "half.*").where("low < high")
    leaves = nodes.select(F.col("low").alias("shard"), F.explode(F.arrays_zip("sources", "quotas")).alias("q"))
    so_far = F.sum("q.quotas").over(Window.partitionBy("q.sources").orderBy("shard"))
    ends = leaves.select(F.col("q.sources").alias("source_no"), "shard", so_far.alias("end"))
    ends = ends.groupBy("source_no").agg(F.array_sort(F.collect_list(F.struct("shard", "end"))).alias("ends"))
    return ends.select("source_no", F.col("ends.end").alias("ends"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.0,
    max_repeats: int = 3,
    shards: int = 8,
    block_words: int = 1 << 20,
    seed: int = 17,
) -> DataFrame:
    """How often and where the mix takes each row, as a repeatable random choice.

    Whole documents are taken. The last block drawn from a source is cut where its
    target is reached, and one more document fills what the cut leaves. Null and
    empty texts have no words and follow their block; a source without
    words is not drawn. Rows that repeat an id and a text count as that many
    documents and go together. Other columns of ``docs`` are not read.

    Returns (id, key, size, source_size, target, taken, shards): sizes in words;
    ``taken`` counts repeats; ``shards`` has one entry for each copy in the mix.
    """
    sized = saved(
        docs.select(
            F.col(id_col).alias("id"),
            row_key(id_col, text_col).alias("key"),
            F.col(source_col).cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "words",
    )
    sources = saved(
        source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_repeats), "sources"
    ).withColumn("passes", F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) + 1e-9))
    sources = sources.withColumn("part", F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("source_size")))

    block = F.pmod(F.xxhash64(F.lit(seed), "key"), F.ceil(F.greatest("source_size", F.lit(1)) / block_words)).cast("long")
    members = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop("source").withColumn("block", block)

    permuted = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed + 1), "block"), "block")
    blocks = (
        members.groupBy("source_no", "block", "passes", "part")
        .agg(F.sum("size").alias("words"))
        .withColumn("need", F.col("part") - F.sum("words").over(permuted) + F.col("words"))
        .withColumn("draws", F.col("passes") + F.when(F.col("need") > 0, 1).otherwise(0))
    )
    blocks = saved(blocks.select("source_no", "block", "words", "need", "draws"), "blocks")
    quotas = shard_quotas(blocks.groupBy("source_no").agg(F.sum("draws").alias("draws")), shards, seed + 2)
    turn = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed + 3), "pass", "block"), "pass", "block")
    placed = (
        blocks.where("draws > 0")
        .withColumn("pass", F.explode(F.sequence(F.lit(1).cast("long"), "draws")))
        .withColumn("turn", F.row_number().over(turn))
        .join(quotas, "source_no")
        .withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("turn"))))
        .groupBy("source_no", "block")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("pass", "shard"))), lambda x: x["shard"]).alias("by_pass"))
    )
    blocks = blocks.join(placed, ["source_no", "block"], "left")

    within = Window.partitionBy("source_no", "block").orderBy(F.xxhash64(F.lit(seed + 4), "key"), "key")
    whole = Window.partitionBy("source_no", "block")
    fits = F.sum("size").over(within) <= F.col("need")
    gap = F.col("need") - F.coalesce(F.sum(F.when(F.col("fits"), F.col("size"))).over(whole), F.lit(0))
    miss = F.struct(F.abs(F.col("size") - F.col("gap")).alias("by"), F.col("number").alias("number"))
    last = F.min(F.when(~F.col("fits"), miss)).over(whole)
    extra = F.col("fits") | ((F.col("last.number") == F.col("number")) & (F.col("last.by") < F.col("gap")))
    copies = (F.col("passes") + F.when(extra, 1).otherwise(0)).cast("int")
    return (
        members.join(blocks, ["source_no", "block"])
        .withColumn("number", F.row_number().over(within))
        .withColumn("fits", (F.col("need") > 0) & fits)
        .withColumn("gap", gap)
        .withColumn("last", last)
        .withColumn("copies", copies)
        .select(
            "id", "key", "size", "source_size", "target",
            (F.col("size") * F.col("copies")).alias("taken"),
            F.slice(F.coalesce("by_pass", F.array().cast("array<int>")), F.lit(1), F.col("copies")).alias("shards"),
        )
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 17, **options) -> DataFrame:
    """The mix itself: a row of ``docs`` for each copy taken, shard by shard and shuffled within each.

    Takes the options of :func:`mix_sources`. Columns are those of ``docs``.
    """
    plan = mix_sources(docs, id_col, text_col, seed=seed, **options)
    key, shard, order = (free_name(docs, n) for n in ("row_key", "mix_shard", "mix_order"))
    # Repeated rows were counted one by one; the n-th of them takes the n-th plan.
    plan = plan.groupBy("key").agg(F.flatten(F.collect_list("shards")).alias(shard), F.count("*").alias("rows"))
    docs_once = docs.withColumn(key, row_key(id_col, text_col)).dropDuplicates([key])
    copies = docs_once.join(plan.select(F.col("key").alias(key), shard), key).select(*docs.columns, key, F.posexplode(shard).alias(order, shard))
    copies = copies.withColumn(order, F.xxhash64(F.lit(seed), key, order))
    return copies.repartitionByRange(shard, order).sortWithinPartitions(shard, order).select(*docs.columns)


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The words a 5:2:1 mix of the corpus's sources takes from every document."""
    return mix_sources(read_corpus(spark, folder, "documents")).withColumnRenamed("id", "doc_id").drop("key")
