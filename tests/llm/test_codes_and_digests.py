"""Vector codes, piece encoding and the manifest against brute force on small invented rows."""

from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlake.llm import merkle, pieces, vector_codes
from stationlake.llm.common import components

# All texts are made up for the tests.
TEXTS = [
    "A quiet river, and a boat.", "  two  spaces   and more ", "", " ", None, "tab\tand\nline\r\n", "über Straße naïve café", "中文字符 and 漢字",
    "😀 family 👨‍👩‍👧 x", "▁ mark ▁▁ text", "<s> not special </s> <0x0A> <unk>", "x" * 3000, "ab" * 40 + " " * 40, "null\0char", "A quiet river, and a boat.",
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.VOCABULARY)


def test_pieces_equal_the_library(spark, vocabulary):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=vocabulary)
    rows = [(i if i else None, t, "x", 1) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, decoded long")
    got = pieces.encode_texts(docs.repartition(3), vocabulary).collect()
    want = [(i, library.encode(t or "")) for i, t, *_ in rows]
    order = lambda pair: (pair[0] is not None, pair[0], pair[1])
    assert sorted(((r["id"], r["ids"]) for r in got), key=order) == sorted(want, key=order)
    assert all(r["decoded"] == library.decode(r["ids"]) and r["corrected"] == 0 for r in got)
    assert pieces.encode_texts(docs.where("false"), vocabulary).count() == 0


def test_heap_and_matrix_merge_alike(vocabulary):
    encoder = pieces.PieceEncoder(vocabulary)
    draw = np.random.default_rng(1)
    words = ["▁" + "".join(draw.choice(list("etaoins.▁é1"), n)) for n in draw.integers(0, 31, 500)]
    assert [np.frombuffer(ids, np.int32).tolist() for ids in encoder.merged(words)] == [encoder.merge_alone(w) for w in words]


def nearest(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distance = ((x[:, None] - entries) ** 2).sum(2)
    return distance.argmin(1), distance.min(1)


def test_search_is_exact_with_ties():
    draw = np.random.default_rng(2)
    for spread in (2, 1000):  # few values make many ties
        book = vector_codes.Codebook(draw.integers(-spread, spread, (70, 3)))
        x = draw.integers(-spread, spread, (900, 3))
        for got, want in zip(book.nearest(x), nearest(x, book.entries), strict=True):
            assert (got == want).all()


def test_codes_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(300, 8))
    rows = [(i, x[i].tolist(), i % 3 or None, "x") for i in range(300)]
    rows += [(5, x[5].tolist(), 2, "x"), (None, x[6].tolist(), 2, "x"), (900, None, 1, "x")]
    rows += [(901 + i, [bad, *x[0][1:].tolist()], 1, "x") for i, bad in enumerate([None, float("nan"), float("inf")])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string").repartition(4)
    codes, books = vector_codes.compressed(vectors, parts=2, entries=20, rounds=3)

    kept = sorted(rows[:302], key=lambda r: (r[0] is None, r[0]))
    whole = np.floor(1024 * np.array([r[1] for r in kept])).astype(np.int64)
    want = [(p, p[:20].copy()) for p in (whole[:, :4], whole[:, 4:])]
    for _ in range(3):
        for p, book in want:
            near, _ = nearest(p, book)
            for e in set(near.tolist()):
                book[e] = p[near == e].sum(0) // (near == e).sum()
    assert all((a == b).all() for a, (_, b) in zip(books, want, strict=True))
    found = [nearest(p, book) for p, book in want]
    expected = [(r[0], r[2], [int(c[i]) for c, _ in found], int(sum(d[i] for _, d in found))) for i, r in enumerate(kept)]
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in codes.collect())
    assert np.abs(vector_codes.decoded(np.array([e[2] for e in expected]), books) - np.array([r[1] for r in kept])).mean() < 0.8

    assert vector_codes.compressed(vectors.where("false"))[0].count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compressed(vectors, parts=3)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def brute_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a run of digests, and each one's siblings level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            run = nodes[i - i % fan_out :][:fan_out]
            path.append(("".join(run[: i % fan_out]), "".join(run[i % fan_out + 1 :])))
        at = [i // fan_out for i in at]
        nodes = [digest("".join(nodes[i : i + fan_out])) for i in range(0, len(nodes), fan_out)]
    return nodes[0], paths


@pytest.mark.parametrize("fan_out", [2, 3, 4])
def test_manifest_equals_brute_force(spark, fan_out):
    sources = [None, "", "b", "ä", "b"]
    rows = [(i // 2 if i < 10 else i, sources[i % 5] if i % 3 else "b", None if i % 4 else f"t{i}", "x") for i in range(40)]
    rows += [(None, "only", "t", "x"), (7, "b", "same", "x"), (7, "b", "same", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, path string")
    recorded = merkle.record_digest(F.col("doc_id"), F.col("text"))
    received = merkle.record_digest(F.col("doc_id"), F.when(F.col("doc_id") == 12, "changed").otherwise(F.col("text")))
    got = merkle.proven_rows(docs.repartition(4), recorded, received, fan_out=fan_out).collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for i, source, text, _ in rows:
        trees.setdefault(source, []).append((i is not None, i, digest(field(i) + field(text))))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    lower = [brute_tree([leaf for *_, leaf in sorted(trees[s])], fan_out) for s in names]
    root, upper = brute_tree([subroot for subroot, _ in lower], fan_out)
    want = [
        (i, leaf, subroot, root, path + above)
        for s, (subroot, paths), above in zip(names, lower, upper, strict=True)
        for (_, i, leaf), path in zip(sorted(trees[s]), paths, strict=True)
    ]
    assert sorted(map(str, want)) == sorted(str((r["id"], r["leaf"], r["subroot"], r["root"], [tuple(p) for p in r["path"]])) for r in got)
    assert {r["id"] for r in got if not r["verified"]} == {12}
    assert all((r["folded_root"] == root) == r["verified"] for r in got)


def test_manifest_of_nothing_and_of_one_row(spark):
    docs = spark.createDataFrame([(1, None, "t")], "doc_id long, source string, text string")
    leaf = merkle.record_digest(F.col("text"))
    row = merkle.proven_rows(docs, leaf, leaf).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] and row["verified"] and not row["path"]
    assert merkle.proven_rows(docs.where("false"), leaf, leaf).count() == 0


def test_components_of_stars_and_chains(spark):
    star = [(0, i) for i in range(1, 3000)]
    chain = [(i, i + 1) for i in range(10_000, 10_060)]
    pairs = [(20_001, 20_000), (20_001, 20_000), (5, 5), (30_000, 30_000)]
    edges = spark.createDataFrame(star + chain + pairs, "a long, b long").repartition(5)
    want = {i: 0 for i in range(1, 3000)} | {i: 10_000 for i in range(10_001, 10_061)} | {20_001: 20_000}
    assert {r["node"]: r["root"] for r in components(edges).collect()} == want
    assert components(edges.where("false")).count() == 0


def test_components_of_one_dense_group_take_few_tasks(spark):
    edges = spark.createDataFrame([(i, j) for i in range(1, 60) for j in range(i)], "a long, b long")
    context, group = spark.sparkContext, "dense group"
    kept = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        for key, value in zip(kept, ("40", "false"), strict=True):
            spark.conf.set(key, value)
        context.setJobGroup(group, group)
        assert {(r["node"], r["root"]) for r in components(edges).collect()} == {(i, 0) for i in range(1, 60)}
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for key, value in kept.items():
            spark.conf.set(key, value)
    status = context.statusTracker()
    stages = {s for job in status.getJobIdsForGroup(group) for s in status.getJobInfo(job).stageIds}
    assert sum(info.numCompletedTasks for s in stages if (info := status.getStageInfo(s))) < 5 * 40
