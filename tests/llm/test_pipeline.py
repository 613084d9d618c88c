"""The whole corpus pipeline, stage by stage, on invented documents with nulls and repeated rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def folder(spark, tmp_path) -> str:
    """Documents made up for the test: prose, junk that the labels reject, copies, near copies, nulls and a repeated row."""
    draw = random.Random(8)
    words = [a + b for a in ("ka", "lo", "mi", "re", "tu", "se") for b in ("n", "st", "ra", "pel", "o", "v")]
    prose = lambda: " ".join(draw.choice(words) + draw.choice(words) for _ in range(60))
    junk = lambda: " ".join(draw.choice(("$$$", "!!!", "CLICK", "W1N", "###")) for _ in range(60))
    rows = [(i, prose() if i % 3 else junk()) for i in range(150)]
    first = rows[1][1]
    rows += [(200, first), (201, first.upper()), (202, first + " end"), (None, first), (203, None), (204, ""), (None, None), rows[2], rows[2]]
    table = [(i, t, None if n % 7 == 0 else "en", ("a", "b", None)[n % 3], None) for n, (i, t) in enumerate(rows)]
    spark.createDataFrame(table, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i % 3 > 0), 0) for i in range(150)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_every_stage_takes_effect_and_a_second_run_goes_on(spark, folder, tmp_path, monkeypatch):
    kept = str(tmp_path / "kept")
    broken = [*corpus_pipeline.STAGES[:3], ("mixing sources", lambda *_: 1 / 0), corpus_pipeline.STAGES[4]]
    with monkeypatch.context() as lost:
        lost.setattr(corpus_pipeline, "STAGES", broken)
        with pytest.raises(ZeroDivisionError):
            corpus_pipeline.run(spark, folder, kept)

    begun = []
    noted = [(name, lambda *args, name=name, stage=stage: begun.append(name) or stage(*args)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", noted)
    packed = corpus_pipeline.run(spark, folder, kept).select("doc_id", "piece", "start", "length").collect()
    assert begun == ["mixing sources", "best-fit packing"]

    paths = {r["stage"]: r["path"] for r in spark.read.parquet(f"{kept}/finished").where("stage is not null").collect()}
    source = spark.read.parquet(f"{folder}/documents.parquet")
    stages = {name: spark.read.parquet(path) for name, path in paths.items()}
    assert all(stage.columns == source.columns for stage in stages.values())
    texts = {name: Counter(r["text"] for r in stage.collect()) for name, stage in stages.items()}
    given = Counter(r["text"] for r in source.collect())

    good = texts["quality classifier"]
    assert good <= given
    prose = [r["text"] for r in source.where("doc_id < 150 and doc_id % 3 > 0").distinct().collect()]
    assert all(good[t] == given[t] for t in prose)
    assert not any(t and "CLICK" in t for t in good)

    plain = lambda t: (t or "").lower()
    exact = texts["exact dedup"]
    assert exact <= good
    assert Counter(map(plain, exact.elements())) == Counter(set(map(plain, good)))

    near = texts["n-gram Jaccard join"]
    assert near <= exact
    groups = lambda found: {plain(t).removesuffix(" end") for t in found}
    assert groups(near) == groups(exact) and len(groups(near)) == near.total()

    assert set(texts["mixing sources"]) <= set(near)
    mixed = Counter(r["doc_id"] for r in stages["mixing sources"].collect() if r["text"])
    assert Counter(r["doc_id"] for r in packed if r["piece"] == 0 and r["length"] > 1) == mixed
