"""Corpus operators against brute force on small invented rows, odd ones included.

All texts are random words made up for the tests.
"""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stationlake.llm import (
    exact_dedup,
    language_model,
    line_dedup,
    mixing,
    ngram_join,
    packing,
    quality,
    sharding,
    substring_dedup,
    vector_dedup,
)

# The last three columns clash with names that the operators use for their own.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, key string, kept boolean"
VOCABULARY = [a + b for a in ("ka", "lo", "Mi", "re", "éa", "tu") for b in ("n", "st", "ra", "ß", "X", "pel", "o")]


def invented_texts() -> list[str | None]:
    draw = random.Random(4)
    words = lambda n: [draw.choice(VOCABULARY) + draw.choice(VOCABULARY) for _ in range(n)]
    texts: list[str | None] = [" ".join(words(draw.randint(20, 200))) for _ in range(25)]
    passage = " ".join(words(60))
    texts += [f"{' '.join(words(30))}\n{passage}\n{' '.join(words(30))}" for _ in range(20)]
    for _ in range(22):  # near copies of one text
        near = texts[0].split()
        near[draw.randrange(len(near))] = draw.choice(VOCABULARY)
        texts.append(" ".join(near))
    line = words(9)
    texts += ["\n".join([" ".join(line), " ".join(words(7)), " ".join(line[:4] + line[5:])]) for _ in range(3)]
    return texts + [texts[3], texts[3].upper(), None, "", " \n\t ", "one two", "One two", "a b \x1c c", " ".join(words(9000))]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(invented_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, None if i % 7 == 0 else f"s{i % 3}", None, "x", "y", True) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def repeated(docs, spark):
    """Some rows twice, and null ids."""
    nulls = spark.createDataFrame([(None, "no id", *[None] * 6), (None, None, *[None] * 6)], SCHEMA)
    return docs.where("doc_id < 4").union(docs.where("doc_id < 2")).union(nulls).union(nulls)


def fold(text: str | None) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    return (fold(text) if lower else text or "").encode().split()


def test_exact_copies(docs, repeated, nothing, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[fold(t)].append(i)
    got = {r["id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in exact_dedup.exact_copies(docs).collect()}
    assert got == {
        i: (max(g), len(g), i == max(g), sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g
    }
    once = exact_dedup.drop_exact_copies(repeated)
    assert once.columns == repeated.columns
    assert sorted(str(r["doc_id"]) for r in once.collect()) == ["0", "1", "2", "3", "None", "None"]
    assert exact_dedup.drop_exact_copies(nothing).count() == 0


def test_mix_reaches_targets(docs, repeated, nothing, texts):
    docs = docs.where(f"doc_id < {len(texts) - 1}")  # whole documents are taken, so one very long one can't meet a target
    plan = mixing.mix_sources(docs, block_words=400, shards=5)
    rows = plan.collect()
    by_source = defaultdict(list)
    for r in rows:
        assert r["taken"] <= 3 * r["size"] and len(r["shards"]) * r["size"] == r["taken"]
        by_source[r["target"], r["source_size"]].append(r)
    total = sum(r["size"] for r in rows)
    assert sum(t for t, _ in by_source) == pytest.approx(total)
    for (target, size), members in by_source.items():
        assert target <= 3 * size + 1e-6
        assert abs(sum(r["taken"] for r in members) - target) < 0.1 * target + 60
    again = mixing.mix_sources(docs.repartition(3), block_words=400, shards=5).collect()
    assert {r["id"]: (r["taken"], r["shards"]) for r in rows} == {r["id"]: (r["taken"], r["shards"]) for r in again}
    mixed = mixing.mixed_documents(docs, block_words=400, shards=5)
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.select("doc_id").collect()) == {r["id"]: len(r["shards"]) for r in rows if r["shards"]}
    assert mixing.mix_sources(repeated).count() == repeated.count()
    assert mixing.mixed_documents(nothing).count() == 0


def test_weights_are_shared_again_above_the_limit(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sources, (5, 2, 1), 1.0, 3).collect()}
    assert got == pytest.approx({"a": 30, "b": 1980 * 2 / 3, None: 1980 / 3})


def test_shards_have_equal_bytes_and_whole_groups(docs, repeated, nothing, texts):
    rows = sharding.shard_documents(docs.where(f"doc_id < {len(texts) - 1}"), shards=3).collect()
    load, slots, home = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        assert r["size"] == len((texts[r["id"]] or "").encode()) + 1
        load[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        home[texts[r["id"]] or ""].add(r["shard"])
    assert max(load.values()) < 1.1 * min(load.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in home.values())
    assert sharding.shard_documents(repeated).count() == repeated.count()
    assert sharding.shard_documents(nothing).count() == 0


def test_equal_texts_stay_together_beside_a_heavy_one(spark):
    """A third of all rows are one long text, and half of them are empty; a few small texts share the long one's cell."""
    heavy = "many copies " * 20
    same_cell = F.shiftrightunsigned(F.xxhash64(F.concat(F.lit("t"), "id")), 48) == F.shiftrightunsigned(F.xxhash64(F.lit(heavy)), 48)
    small = [f"t{r['id']}" for r in spark.range(400_000).where(same_cell).collect()]
    assert small
    texts = [heavy] * 3000 + [None, ""] * 2500 + small * 20 + [f"other {i}" for i in range(1000)]
    rows = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    load, slots, home = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        text = texts[r["id"]] or ""
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, crc32(text.encode()))
        load[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        home[text].add(r["shard"])
    assert len(rows) == len(texts) and max(load.values()) < 1.1 * min(load.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert [len(home[text]) for text in (*small, "")] == [1] * (len(small) + 1) and len(home[heavy]) == 8


def test_another_shard_moves_few_cells():
    loads = [(cell, 1) for cell in range(0, sharding.CELLS, 16)]
    before, after = (sharding.place_on_ring(loads, n, 128, 0.1) for n in (8, 9))
    assert sum(a != b for a, b in zip(before, after, strict=True)) < 0.35 * len(loads)


def test_packing_round_trip(docs, repeated, nothing, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, length=256).collect()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        pieces[r["id"]][r["start"]] = bytes(r["ids"])
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, t in texts.items():
        ids = np.frombuffer(b"".join(p for _, p in sorted(pieces[i].items())), "<u4")
        assert ids.tolist() == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= 1.02 * sum(r["length"] for r in rows) / 256 + 1
    assert packing.pack_documents(repeated, path).select("id").count() == repeated.count()
    assert packing.pack_documents(nothing, path).count() == 0


def test_local_search_empties_a_sequence():
    bins = packing.Bins(np.array([6, 5, 5, 4, 4, 3, 3]), 10)
    bins.bins, bins.free = [[(6, 0), (3, 5)], [(5, 1), (4, 3)], [(5, 2), (4, 4)], [(3, 6)]], [1, 1, 1, 7]
    bins.improve()
    assert sum(map(bool, bins.bins)) == 3
    assert all(sum(size for size, _ in b) + free == 10 for b, free in zip(bins.bins, bins.free, strict=True))


def test_local_search_goes_on_until_nothing_moves():
    lengths = np.random.default_rng(1).integers(650, 720, 1000)
    bins = packing.Bins(lengths, 2048)
    bins.best_fit()
    before = len(bins.bins)
    bins.improve()
    assert sum(map(bool, bins.bins)) < 0.97 * before
    placed = sorted(piece for members in bins.bins for _, piece in members)
    assert placed == list(range(1000)) and all(sum(size for size, _ in members) <= 2048 for members in bins.bins)
    filled = [list(members) for members in bins.bins]
    bins.improve()
    assert bins.bins == filled


def test_repeated_windows_go(docs, repeated, nothing, texts):
    windows = Counter(tuple(w[k : k + 35]) for w in map(words_of, texts.values()) for k in range(len(w) - 34))
    want = {}
    for i, w in ((i, words_of(t)) for i, t in texts.items()):
        gone = {p for k in range(len(w) - 34) if windows[tuple(w[k : k + 35])] > 1 for p in range(k, k + 35)}
        want[i] = (len(w), len(gone), b" ".join(x for p, x in enumerate(w) if p not in gone).decode())
    assert {r["id"]: tuple(r)[1:] for r in substring_dedup.remove_repeats(docs).collect()} == want
    assert substring_dedup.remove_repeats(repeated).count() == repeated.count()
    assert substring_dedup.remove_repeats(nothing).count() == 0


def test_difference_cover_has_every_difference():
    found = {(a - b) % substring_dedup.PERIOD for a in substring_dedup.COVER for b in substring_dedup.COVER}
    assert found == set(range(substring_dedup.PERIOD))


def similar_components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, t in texts.items():
        w = words_of(t, lower=True)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_similar_groups(docs, repeated, nothing, texts):
    found = ngram_join.similar_groups(docs)
    want = similar_components(texts)
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == want
    kept = ngram_join.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, (_, r) in want.items() if i == r}
    assert ngram_join.similar_groups(repeated).count() == repeated.count()
    assert ngram_join.similar_groups(nothing).count() == 0


def test_similar_short_texts_always_meet(spark):
    draw = random.Random(6)
    texts = []
    for size in [7] * 120 + [8, 9, 12, 18, 25, 46] * 15:
        words = [draw.choice(VOCABULARY) + draw.choice(VOCABULARY) for _ in range(size)]
        texts += [" ".join(words), " ".join([*words, "more"])]
    opening = "these five words come first"
    texts += [f"{opening} {i} {i}{end}" for i in range(40) for end in ("", " more")]  # one shingle in many sets
    texts = dict(enumerate(texts))
    found = ngram_join.similar_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == similar_components(texts)


def test_signatures_of_single_sets_take_little_memory():
    alone, shared = np.arange(400_000, dtype=np.int32), np.arange(-500, 0, dtype=np.int32)
    hashes = np.concatenate([alone, shared, shared])
    keys = np.concatenate([alone.astype(np.int64) // 100 * 2 + 10, np.full(500, 2), np.full(500, 4)])
    part = pa.table({"part": pa.array([0], pa.int32()), "hashes": pa.array([hashes]), "keys": pa.array([keys])})
    tracemalloc.start()
    found = ngram_join._meet(part)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.select(["a", "b", "shared"]).to_pylist() == [{"a": 2, "b": 4, "shared": 500}]
    assert peak < 32 * len(hashes)


def test_one_of_similar_texts_without_ids_stays(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(None, text), (None, text + " more"), (None, "something else"), (None, ""), (1, "")]
    kept = ngram_join.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert kept.count() == 4


def test_lines_within_one_word_of_an_earlier_one_go(docs, repeated, nothing, texts):
    earlier: list[tuple] = []
    want = {}

    def near(a: tuple, b: tuple) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
        short, long = sorted((a, b), key=len)
        return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))

    for i, t in texts.items():
        lines, kept = (t or "").split("\n"), []
        for line in lines:
            w = tuple(line.encode().split())
            long = [e for e in earlier if min(len(e), len(w)) >= line_dedup.LEAST_WORDS]
            if not w or w not in earlier and not any(near(w, e) for e in long):
                kept.append(line)
            earlier.append(w)
        want[i] = (0, 0, None) if t is None else (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert {r["id"]: tuple(r)[1:] for r in line_dedup.drop_repeated_lines(docs).collect()} == want
    assert line_dedup.drop_repeated_lines(repeated).count() == repeated.count()
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def test_short_lines_stay_once(spark):
    rows = [(1, "All rights reserved.\n\nHome"), (2, "Home page\nAll  rights reserved.\n\nall rights reserved.\nHome")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(1, 3, 0, rows[0][1]), (2, 5, 2, "Home page\n\nall rights reserved.")}


def test_near_duplicate_vectors(spark):
    random_ = np.random.default_rng(2)
    rows = []
    for i in range(400):
        base = random_.standard_normal(16) if i % 5 else np.full(16, 1.0) + 0.05 * random_.standard_normal(16)
        rows.append((i, [float(x) for x in base], i % 2, "x"))
    rows += [(400, rows[3][1], 1, "x"), (401, rows[3][1], None, "x"), (402, None, 1, "x"), (403, [0.0] * 16, 1, "x")]
    rows += [(404, [float("nan")] * 16, 1, "x"), (405, [None] * 16, 1, "x"), (406, [1.0, 2.0], 1, "x")]
    rows += [(407, [1.0, 2.0], 1, "x"), (408, [1.0, 2.01], 1, "x"), (409, [1.0, 2.0], 0, "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, node string")
    found = vector_dedup.near_duplicates(vectors).cache()
    x = np.array([r[1] for r in rows[:401]], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:401]])
    linked = (x @ x.T >= 0.98) & (label[:, None] == label) & ~np.eye(401, dtype=bool)
    got = {r["id"]: r["n_links"] for r in found.collect()}
    assert [got[i] for i in range(401)] == linked.sum(1).tolist()
    assert [got[i] for i in range(401, 410)] == [0, 0, 0, 0, 0, 2, 2, 2, 0]
    assert {r["component_id"] for r in found.where("id BETWEEN 406 AND 408").collect()} == {406}
    assert vector_dedup.audit_recall(vectors, found, vectors["vec_id"] % 50 == 0) >= 0.9
    assert vector_dedup.near_duplicates(vectors.limit(0)).count() == 0


def test_large_group_of_near_copies_keeps_all_links(spark):
    n, random_ = 40_000, np.random.default_rng(5)
    x = 1 + 0.14 * random_.standard_normal((n, 16))
    rows = pd.DataFrame({"vec_id": np.arange(n), "embedding": x.tolist(), "label": 1})
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = vector_dedup.near_duplicates(vectors).select("id", "n_links").toPandas().set_index("id")["n_links"]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    asked = np.arange(0, n, 200)
    assert got[asked].tolist() == ((x[asked] @ x.T >= 0.98).sum(1) - 1).tolist()


def test_quality_on_held_out_texts(spark, nothing):
    draw = random.Random(9)
    rows = []
    for i in range(400):
        good = i % 3 > 0
        rows.append((i, " ".join(draw.choice(VOCABULARY) + ("" if good else draw.choice(("$$$", "%%%"))) for _ in range(draw.randint(5, 300))), int(good)))
    rows += [(400, None, 1), (401, "", None)]
    both = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    docs = both.select("doc_id", "text")
    score = quality.quality_scorer(docs, both.select("doc_id", "quality").where(~quality.held_out()))
    scored = both.withColumn("score", score("text")).where(quality.held_out() & both["quality"].isNotNull()).collect()
    assert sum((r["score"] >= quality.ACCEPT) == bool(r["quality"]) for r in scored) >= 0.95 * len(scored)
    assert quality.keep_good_documents(nothing, both.limit(0)).count() == 0
    assert quality.keep_good_documents(docs, both.where("quality = 1")).count() == docs.count()


def test_language_model(docs, repeated, nothing, texts):
    training = docs["doc_id"] % 4 != 0
    counts = Counter(w for i, t in texts.items() if i % 4 for w in [*words_of(t, lower=True), None])
    total, distinct = sum(counts.values()), len(counts)
    rows = language_model.score_texts(docs, training).collect()
    for r in rows:
        words = [*words_of(texts[r["id"]], lower=True), None]
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r["base_score"] == pytest.approx(base)
        assert r["score"] < 0
    assert language_model.score_texts(repeated, repeated["doc_id"] > 0).count() == repeated.count()
    assert language_model.score_texts(nothing, nothing["doc_id"] > 0).count() == 0


def test_language_model_equals_a_plain_class_model(spark, docs, texts):
    corpus = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    model = language_model.learn_classes(corpus.select("text"), 3)
    known = {r["hash"]: r["class"] for r in model.known.to_dict("records")}
    for row in model.words.collect():
        known |= dict(zip(row["hashes"], row["classes"], strict=True))
    read = {i: language_model.tokens(pa.array([t or ""]))[:2] for i, t in texts.items()}
    first = lambda hashes, endings: model.group[model.items.of(hashes, endings)].tolist()
    steps = {i: list(zip([model.group[0], *first(*t)], t[0].view(np.int64).tolist(), strict=False)) for i, t in read.items()}

    counts = Counter(word for text in steps.values() for _, word in text)
    follow = Counter((before, known[word]) for text in steps.values() for before, word in text)
    size, kinds, total = Counter(), Counter(known.values()), sum(counts.values())
    left = Counter()
    for (before, own), n in follow.items():
        size[own] += n
        left[before] += n
    assert set(known) == set(counts)

    def log(before, word):
        own = known[word]
        step = (follow[before, own] + 5 * (size[own] + 1) / (total + language_model.CLASSES)) / (left[before] + 5)
        return np.log10(step * (counts[word] + 0.1) / (size[own] + 0.1 * (kinds[own] + 1)))

    for r in language_model.score_with(model, corpus.toDF("id", "text"), 3).collect():
        assert r["score"] == pytest.approx(sum(log(*s) for s in steps[r["id"]]))


def test_rare_words_are_clustered_by_what_they_follow(spark):
    # Made-up words of two kinds that alternate, a few of them often. Their endings say nothing about the kind.
    draw = random.Random(8)
    kinds = [[f"{kind}{i}x{draw.randrange(900)}" for i in range(3000)] for kind in "ab"]
    texts = [" ".join(draw.choice(kinds[i % 2][: draw.choice((50, 3000))]) for i in range(400)) for _ in range(300)]
    model = language_model.learn_classes(spark.createDataFrame([(t,) for t in texts], "text string"), 2)
    found = {h: c for row in model.words.collect() for h, c in zip(row["hashes"], row["classes"], strict=True)}
    assert len(found) > 4000
    together = Counter()
    for kind, words in enumerate(kinds):
        hashes = language_model.tokens(pa.array([" ".join(words)]))[0][:-1].view(np.int64).tolist()
        together.update((found[h], kind) for h in hashes if h in found)
    pure = sum(max(together[c, 0], together[c, 1]) for c in set(found.values()))
    assert pure > 0.9 * len(found)


def test_exchange_finds_alternating_classes():
    often = np.arange(1, 9)
    pairs = np.outer(often, often).astype(float)
    pairs[:4, :4] = pairs[4:, 4:] = 0
    group = language_model.exchange(pairs, classes=2)
    assert len(set(group[:4])) == len(set(group[4:])) == 1 and group[0] != group[4]


def test_pipeline_runs_on_whole_tables(spark, sf_small):
    packed = corpus_pipeline.run(spark, sf_small)
    assert {"doc_id", "piece", "sequence_id", "offset", "ids"} <= set(packed.columns)
    assert packed.count() > 0
