"""Quality of whole documents by attention-based multiple-instance learning.

A document is a bag of passages and has one label. Every passage is encoded
from its bytes, gated attention weighs the passages, and the weighted mean of
their representations gives the score. A document can therefore be marked down for
one bad part, and texts of any length are read whole.

The model is small and is fitted on a bounded sample of labelled documents;
scoring runs beside the text in one pass, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.common import read_corpus
from stationlake.llm.words import text_buffer

PASSAGE_BYTES = 1024
BLOCK_BYTES = 1 << 18
"""Bytes counted at once; bounds the scratch memory for texts of any length."""
PAIRS = 512
WIDTH = 256 + PAIRS
ACCEPT = 0.3
"""Documents that score below this are of low quality."""

Model = dict[str, np.ndarray]


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encoding of every passage, and the row where each text's passages begin.

    A passage is a stretch of ``PASSAGE_BYTES`` bytes. Its encoding is the square root
    of the shares of its bytes and of its hashed byte pairs. An empty or null
    text has one passage of zeros.
    """
    data, starts = text_buffer(column)
    count = np.maximum(1, -(-np.diff(starts) // PASSAGE_BYTES))
    first = np.cumsum(count) - count
    shares = np.zeros((int(count.sum()), WIDTH), np.float32)
    for low in range(0, len(data), BLOCK_BYTES):
        high = min(low + BLOCK_BYTES, len(data))
        # One byte more than the block, for the pair that begins with its last byte.
        end = min(high + 1, len(data))
        owner = np.repeat(np.arange(len(count)), np.diff(np.clip(starts, low, end)))
        spot = first[owner] + (np.arange(low, end) - starts[owner]) // PASSAGE_BYTES
        base, codes = spot[0], data[low:end].astype(np.int64)
        rows = int(spot[-1] - base) + 1
        spot -= base
        single = np.bincount((spot * 256 + codes)[: high - low], minlength=rows * 256)
        pair = ((codes[:-1] * 257 + codes[1:]) * 2654435761 >> 12) % PAIRS
        double = np.bincount((spot[:-1] * PAIRS + pair)[spot[:-1] == spot[1:]], minlength=rows * PAIRS)
        shares[base : base + rows] += np.hstack([single.reshape(rows, 256), double.reshape(rows, PAIRS)])
    shares /= np.maximum(1, shares[:, :256].sum(1, keepdims=True))
    return np.sqrt(shares, out=shares), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(m: Model, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    bag = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
    h = np.tanh(x @ m["encode"] + m["shift"])
    t, s = np.tanh(h @ m["look"]), _sigmoid(h @ m["gate"])
    a = (t * s) @ m["weigh"]
    a = np.exp(a - np.maximum.reduceat(a, first)[bag])
    a /= np.add.reduceat(a, first)[bag]
    z = np.add.reduceat(a[:, None] * h, first)
    return {"bag": bag, "h": h, "t": t, "s": s, "a": a, "z": z, "p": _sigmoid(z @ m["decide"] + m["bias"])}


def _gradient(m: Model, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> Model:
    """Gradient of the mean log loss over the bags."""
    f = _forward(m, x, first)
    bag, h, t, s, a = (f[k] for k in ("bag", "h", "t", "s", "a"))
    out = (f["p"] - y) / len(y)
    dz = np.outer(out, m["decide"])[bag]
    da = (h * dz).sum(1)
    da = a * (da - np.add.reduceat(a * da, first)[bag])
    gated = np.outer(da, m["weigh"])
    dt, ds = gated * s * (1 - t * t), gated * t * s * (1 - s)
    dh = (a[:, None] * dz + dt @ m["look"].T + ds @ m["gate"].T) * (1 - h * h)
    return {
        "encode": x.T @ dh, "shift": dh.sum(0), "look": h.T @ dt, "gate": h.T @ ds, "weigh": (t * s).T @ da,
        "decide": f["z"].T @ out, "bias": out.sum(keepdims=True),
    }


def fit(x: np.ndarray, first: np.ndarray, y: np.ndarray, epochs: int = 40, hidden: int = 32, look: int = 16, bags: int = 64) -> Model:
    """Fit encoder, attention and decision together with Adam on bags of passages."""
    random = np.random.default_rng(5)
    draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    mean, spread = x.mean(0), x.std(0) + 0.01
    x = (x - mean) / spread
    m = {
        "encode": draw(WIDTH, hidden), "shift": np.zeros(hidden), "look": draw(hidden, look), "gate": draw(hidden, look),
        "weigh": draw(look), "decide": draw(hidden), "bias": np.zeros(1),
    }
    m = {k: v.astype(np.float32) for k, v in m.items()}
    fast, slow = ({k: np.zeros_like(v) for k, v in m.items()} for _ in range(2))
    step = 0
    last = np.append(first[1:], len(x))
    for epoch in range(epochs):
        order = random.permutation(len(y))
        rate = 0.003 * (1 - epoch / epochs)
        for at in range(0, len(order), bags):
            pick = order[at : at + bags]
            rows = np.concatenate([np.arange(first[i], last[i]) for i in pick])
            size = last[pick] - first[pick]
            step += 1
            for k, g in _gradient(m, x[rows], np.cumsum(size) - size, y[pick]).items():
                g = g + 1e-4 * m[k]
                fast[k] += 0.1 * (g - fast[k])
                slow[k] += 0.001 * (g * g - slow[k])
                m[k] -= (rate * fast[k] / (1 - 0.9**step) / (np.sqrt(slow[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    # The scaling of the inputs becomes part of the encoder.
    m["shift"] = m["shift"] - (mean / spread) @ m["encode"]
    m["encode"] = m["encode"] / spread[:, None]
    return m


def score_texts(model: Model, column: pa.Array) -> np.ndarray:
    """Score of every text, a few hundred thousand bytes at a time."""
    out = []
    _, starts = text_buffer(column)
    at = 0
    while at < len(column):
        end = min(len(column), max(at + 1, int(np.searchsorted(starts, starts[at] + 2 * BLOCK_BYTES, "right")) - 1))
        out.append(_forward(model, *passages(column[at:end]))["p"])
        at = end
    return np.concatenate(out).astype(np.float64) if out else np.zeros(0)


def quality_scorer(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    most_labels: int = 6000,
    most_bytes: int = 1 << 16,
) -> Callable[[Column], Column]:
    """Learn quality from labelled documents and return a function from a text column to its score, 0 to 1.

    Learns from at most ``most_labels`` labelled documents of at most
    ``most_bytes`` bytes each, chosen by the hash of their id. Null labels and labels
    without a document are left out, as is a repeated id. If the labels left are
    all alike, every text scores their common value; without any, 1.
    """
    labels = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    chosen = labels.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(most_labels)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.octet_length("text") <= most_bytes)
    sample = texts.join(F.broadcast(chosen), "id").dropDuplicates(["id"]).toPandas().sort_values("id")
    y = sample["label"].to_numpy(np.float32)
    if len(set(y)) < 2:
        return lambda text: F.lit(float(y[0]) if len(y) else 1.0)
    model = fit(*passages(pa.array(sample["text"], pa.string())), y)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(score_texts(model, text))

    return score


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is kept out of learning, by the checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0


def keep_good_documents(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """``docs`` without the documents that score below ``accept``."""
    score = quality_scorer(docs, labels)
    return docs.where(score(F.col("text")) >= accept)


def scored_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned without the fifth that is held out."""
    docs = read_corpus(spark, folder, "documents")
    score = quality_scorer(docs, read_corpus(spark, folder, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
