"""A Brown class-based bigram model of a corpus, and the log probability of every text.

Every word belongs to one class. The model is
P(class | class of the word before) * P(word | class). Classes come from exchange clustering, in two steps.

1. Items are moved between classes as long as that raises the likelihood of the corpus's bigrams. An item is one of the
   most frequent words, or all other words with the same ending. This gives every word of any text a first class
   without a look-up in the vocabulary.
2. Every other word of the vocabulary is then moved by itself to the class that fits the classes it follows. How often each word
   follows each class is counted and stays distributed. All words move at once, each sweep raises
   the likelihood, and only the class table travels between the sweeps.

As the word before, a word counts with its first class; so a text can be scored without putting its words' classes
back in order. Counts cover all training texts, and the words clustered one by one grow with the vocabulary. Frequent words, a fixed
number, are sent to every task; the others of each text are dealt by hash to the part of the vocabulary that holds them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.common import read_corpus, saved
from stationlake.llm.repeats import flat, part_count, rows_by_part
from stationlake.llm.words import ENDINGS, slices, word_hashes

END = np.uint64(0)
"""Stands for the end of a text, which is a token and the context of the first word."""
ITEMS = 1024
FIRST_ENDING = ITEMS - ENDINGS
CLASSES = 48
FREQUENT = 1 << 15
PRIOR = 0.1
"""Added to the count of every word, and of one unknown word for each class."""
CELL_ROWS = 1 << 16
STAY = 3.0
"""How much likelier, as a natural logarithm, a word's contexts must be in another class for it to leave that of its ending."""
SWEEPS = 6


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, each token's ending, and where each text's tokens begin."""
    words, offsets, endings = word_hashes(column, fold_case=True, endings=True)
    size = np.diff(offsets)
    place = np.arange(len(words)) + np.repeat(np.arange(len(size)), size)
    out, ends = np.full(len(words) + len(size), END), np.zeros(len(words) + len(size), np.int32)
    out[place], ends[place] = words, endings
    return out, ends, offsets + np.arange(len(offsets))


def _parts_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)


def add_by_row(rows: np.ndarray, values: dict[str, np.ndarray]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Distinct row numbers and the sums of their values."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])) if len(rows) else np.zeros(0, np.int64)
    return rows[first], {k: np.add.reduceat(v[order], first) if len(first) else v for k, v in values.items()}


def count_words(texts: DataFrame, parts: int) -> DataFrame:
    """Count of every distinct token of column ``text``, as (hash, count)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (some for whole in batches for some in slices(whole, 0)):
            words, counts = np.unique(tokens(batch.column(0))[0], return_counts=True)
            yield rows_by_part(_parts_of(words, parts), {"hashes": words.view(np.int64), "counts": counts})

    def add(table: pa.Table) -> pa.Table:
        words, sums = add_by_row(flat(table, "hashes"), {"count": flat(table, "counts")})
        return pa.table({"hash": words, **sums})

    counted = texts.mapInArrow(count, "part int, hashes array<long>, counts array<long>")
    return saved(counted.groupBy("part").applyInArrow(add, "hash long, count long"), "vocabulary")


def frequent_words(words: DataFrame, most: int = FREQUENT) -> pd.DataFrame:
    """The rows of ``words`` (hash, count and others) down to the lowest level of frequency that at most ``most`` words reach.

    A level is an eighth of a doubling. Only the number of words of each is gathered to find it.
    """
    level = F.floor(8 * F.log2("count"))
    left, least = most, float("inf")
    for row in sorted(words.groupBy(level.alias("level")).agg(F.count("*").alias("words")).collect(), reverse=True):
        left -= row["words"]
        if left < 0:
            break
        least = row["level"]
    return words.where(level >= F.lit(least)).toPandas().sort_values(["count", "hash"], ascending=[False, True])


class Items:
    """The clustering item of every token: a frequent word's own, or that of its ending."""

    def __init__(self, frequent: np.ndarray):
        own = np.append(END, frequent[frequent != END][: FIRST_ENDING - 1])
        self.order = np.argsort(own)
        self.hashes = own[self.order]

    def of(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, self.order[at], FIRST_ENDING + endings)


def count_pairs(texts: DataFrame, items: Items) -> np.ndarray:
    """How often each item follows each other one in all texts: a matrix of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(ITEMS * ITEMS, np.int64)
        for batch in (some for whole in batches for some in slices(whole, 0)):
            words, endings, _ = tokens(batch.column(0))
            item = items.of(words, endings)
            before = np.append(0, item[:-1])
            pairs += np.bincount(before * ITEMS + item, minlength=ITEMS * ITEMS)
        rows = np.flatnonzero(pairs.reshape(ITEMS, ITEMS).any(1))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(rows) * ITEMS + 1, ITEMS), pa.int32()), pa.array(pairs.reshape(ITEMS, ITEMS)[rows].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), lists], ["item", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = flat(table, "counts").reshape(-1, ITEMS).sum(0)
        return pa.table({"item": table["item"][:1], "counts": pa.array([total], pa.list_(pa.int64()))})

    schema = "item int, counts array<long>"
    counted = texts.mapInArrow(count, schema)
    # Added in two steps, so that no task gathers a row from every other one.
    some = counted.withColumn("some", F.spark_partition_id() % 64).groupBy("item", "some").applyInArrow(add, schema)
    out = np.zeros((ITEMS, ITEMS))
    for row in some.groupBy("item").applyInArrow(add, schema).collect():
        out[row["item"]] = row["counts"]
    return out


def _nlogn(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 12) -> np.ndarray:
    """Assign each item to a class by exchange: move it where the bigram likelihood is highest, until no item moves."""
    weight = pairs.sum(0) + pairs.sum(1)
    by_weight = np.argsort(-weight, kind="stable")
    group = np.zeros(len(pairs), np.int64)
    group[by_weight] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[group]
    table = member.T @ pairs @ member
    every = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for i in by_weight[weight[by_weight] > 0]:
            old = group[i]
            own = pairs[i, i]
            right = np.bincount(group, pairs[i], classes)
            left = np.bincount(group, pairs[:, i], classes)
            right[old] -= own
            left[old] -= own
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= own
            # Likelihood gained by adding the item to each class: its row, its column and their crossing.
            gain = _nlogn(table + right).sum(1) - _nlogn(table).sum(1)
            gain += (_nlogn(table + left[:, None]) - _nlogn(table)).sum(0)
            cross = table[every, every]
            gain += _nlogn(cross + right + left + own) - _nlogn(cross + right) - _nlogn(cross + left) + _nlogn(cross)
            for total, more in ((table.sum(1), right.sum() + own), (table.sum(0), left.sum() + own)):
                gain -= _nlogn(total + more) - _nlogn(total)
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-6 else old
            table[new] += right
            table[:, new] += left
            table[new, new] += own
            group[i] = new
            moved += new != old
        if not moved:
            break
    return group


def count_contexts(texts: DataFrame, items: Items, group: np.ndarray, parts: int) -> DataFrame:
    """How often every word without an item of its own follows each class.

    Rows hold sorted arrays, and no word is in two rows. A context is the class before, times CLASSES, plus the word's first class.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (some for whole in batches for some in slices(whole, 0)):
            words, endings, _ = tokens(batch.column(0))
            item = items.of(words, endings)
            context = np.append(group[0], group[item[:-1]]) * CLASSES + group[item]
            rest = item >= FIRST_ENDING
            names, index = np.unique(words[rest], return_inverse=True)
            pairs, counts = np.unique(index * CLASSES**2 + context[rest], return_counts=True)
            words = names[pairs // CLASSES**2]
            yield rows_by_part(_parts_of(words, parts), {"hashes": words.view(np.int64), "contexts": (pairs % CLASSES**2).astype(np.int16), "counts": counts})

    def add(table: pa.Table) -> pa.Table:
        hashes, contexts, counts = (flat(table, c) for c in ("hashes", "contexts", "counts"))
        order = np.lexsort((contexts, hashes))
        hashes, contexts = hashes[order], contexts[order]
        first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (contexts[1:] != contexts[:-1])))
        columns = {"hashes": hashes[first], "contexts": contexts[first], "counts": np.add.reduceat(counts[order], first)}
        word = np.flatnonzero(np.append(True, np.diff(columns["hashes"]) != 0))
        begin = word[np.append(True, np.diff(word // CELL_ROWS) != 0)]
        offsets = pa.array(np.append(begin, len(first)), pa.int32())
        lists = {k: pa.ListArray.from_arrays(offsets, pa.array(v)) for k, v in columns.items()}
        return pa.table({"part": pa.array(np.full(len(begin), table["part"][0].as_py()), pa.int32()), **lists})

    schema = "part int, hashes array<long>, contexts array<short>, counts array<long>"
    return saved(texts.mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema), "contexts")


def best_classes(hashes: np.ndarray, contexts: np.ndarray, counts: np.ndarray, fit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word's contexts begin, and the class they fit best; ``fit`` is the log probability of a class before, given the word's class."""
    new = np.append(True, hashes[1:] != hashes[:-1])
    first, word = np.flatnonzero(new), np.cumsum(new) - 1
    score = np.bincount(word * CLASSES + contexts // CLASSES, counts, len(first) * CLASSES).reshape(-1, CLASSES) @ fit
    score[np.arange(len(first)), contexts[first] % CLASSES] += STAY
    return first, score.argmax(1)


def class_table(contexts: DataFrame, fit: np.ndarray) -> np.ndarray:
    """How often each class is followed by each other one, when every word is in the class that fits it best."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(CLASSES**2, np.int64)
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            hashes, before, counts = (c.flatten().to_numpy() for c in row.columns)
            first, best = best_classes(hashes, before, counts, fit)
            own = np.repeat(best, np.diff(np.append(first, len(hashes))))
            np.add.at(table, before // CLASSES * CLASSES + own, counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES**2), pa.int32()), pa.array(table)], ["cell", "count"])

    counted = contexts.select("hashes", "contexts", "counts").mapInArrow(count, "cell int, count long")
    out = np.zeros(CLASSES**2)
    for row in counted.groupBy("cell").agg(F.sum("count").alias("total")).collect():
        out[row["cell"]] = row["total"]
    return out.reshape(CLASSES, CLASSES)


@dataclass
class ClassModel:
    """A trained model: each item's first class, every word's own class, and how often class follows class."""

    items: Items
    group: np.ndarray
    words: DataFrame
    """(part, hashes, counts, classes) of all words without an item of their own."""
    known: pd.DataFrame
    """(hash, count, class) of the items' own words and of other frequent ones."""
    follow: np.ndarray
    kinds: np.ndarray
    """Distinct words of each class."""

    def steps(self) -> np.ndarray:
        """Log10 of P(class | class before), less the size of the class that a word's count is to be divided by."""
        size = self.follow.sum(0)
        share = (size + 1) / (size.sum() + CLASSES)
        step = np.log10((self.follow + 5 * share) / (self.follow.sum(1, keepdims=True) + 5))
        return step - np.log10(size + PRIOR * (self.kinds + 1))


def learn_classes(texts: DataFrame, parts: int) -> ClassModel:
    """Cluster all words of column ``text`` and count how their classes follow each other."""
    frequent = frequent_words(count_words(texts, parts))
    items = Items(frequent["hash"].to_numpy(np.int64).view(np.uint64))
    pairs = count_pairs(texts, items)
    group = exchange(pairs)
    contexts = count_contexts(texts, items, group, parts)

    member = np.eye(CLASSES)[group]
    own = member.T @ pairs[:, :FIRST_ENDING] @ member[:FIRST_ENDING]
    follow = member.T @ pairs @ member
    for _ in range(SWEEPS):
        before = (follow.sum(1, keepdims=True) + 1) / (follow.sum() + CLASSES)
        fit = np.log((follow + before) / (follow.sum(0) + 1))
        last, follow = follow, own + class_table(contexts, fit)
        if (follow == last).all():
            break

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            hashes, before, counts = (c.flatten().to_numpy() for c in row.columns[1:])
            first, best = best_classes(hashes, before, counts, fit)
            values = hashes[first], np.add.reduceat(counts, first), best.astype(np.int16)
            lists = [pa.ListArray.from_arrays(pa.array([0, len(first)], pa.int32()), pa.array(v)) for v in values]
            yield pa.RecordBatch.from_arrays([row.column(0), *lists], ["part", "hashes", "counts", "classes"])

    words = saved(contexts.mapInArrow(choose, "part int, hashes array<long>, counts array<long>, classes array<short>"), "classes")
    single = words.select(F.inline(F.arrays_zip("hashes", "counts", "classes"))).toDF("hash", "count", "class")
    named = pd.DataFrame({"hash": items.hashes.view(np.int64), "count": pairs.sum(0)[items.order].astype(np.int64), "class": group[items.order]})
    named = named[named["count"] > 0]
    kinds = np.bincount(named["class"], minlength=CLASSES)
    for row in single.groupBy("class").agg(F.count("*").alias("words")).collect():
        kinds[row["class"]] += row["words"]
    return ClassModel(items, group, words, pd.concat([named, frequent_words(single)]), follow, kinds)


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a class-based bigram model and a unigram one.

    Both learn from the rows where ``training`` is true. A-Z count as a-z; a
    null or empty text is its end alone. Null ids and repeated rows are scored
    like any others. Without training texts all words are unknown. Other columns are not read.

    Returns (id, n_tokens, n_known, train_tokens, base_score, score).
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    parts = part_count(texts)
    return score_with(learn_classes(texts.where("training").select("text"), parts), texts, parts)


def score_with(model: ClassModel, texts: DataFrame, parts: int) -> DataFrame:
    """Scores of ``texts`` (id, text); ``parts`` is the number that the model's words were dealt to."""
    items, group, step = model.items, model.group, model.steps()
    known_words = model.known.assign(hash=model.known["hash"].to_numpy(np.int64).view(np.uint64)).sort_values("hash")
    frequent = np.append(known_words["hash"].to_numpy(np.uint64), np.uint64(2**64 - 1))
    logs = np.append(np.log10(known_words["count"].to_numpy(float) + PRIOR), 0)
    classes = np.append(known_words["class"].to_numpy(np.int64), 0)

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What a text's frequent words give, and its other words with their contexts."""
        for batch in (some for whole in batches for some in slices(whole, 1)):
            words, endings, begin = tokens(batch.column(1))
            of = group[items.of(words, endings)]
            before = np.append(group[0], of[:-1])
            at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
            known = (frequent[at] == words) & (at < len(frequent) - 1)
            first = begin[:-1]
            values = np.where(known, step[before, classes[at]], 0.0), np.where(known, logs[at], 0.0), known.astype(np.int64)
            sums = [np.add.reduceat(x, first) if len(first) else x for x in values]
            rare = pa.array(np.append(0, np.cumsum(~known))[begin], pa.int32())
            contexts = (before * CLASSES + of)[~known].astype(np.int16)
            lists = [pa.ListArray.from_arrays(rare, pa.array(v)) for v in (words[~known].view(np.int64), contexts)]
            columns = [batch.column(0), batch.column(2), pa.array(np.diff(begin)), *map(pa.array, sums), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["id", "row", "n_tokens", "steps", "words", "known", "rare", "contexts"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.repeat(batch.column(0).to_numpy(), pc.list_value_length(batch.column(1)).to_numpy())
            hashes, contexts = batch.column(1).flatten().to_numpy(), batch.column(2).flatten().to_numpy()
            yield rows_by_part(_parts_of(hashes.view(np.uint64), parts), {"rows": rows, "hashes": hashes, "contexts": contexts})

    def look_up(asked: pa.Table, held: pa.Table) -> pa.Table:
        rows, words, contexts = (flat(asked, c) for c in ("rows", "hashes", "contexts"))
        hashes, counts, own = (flat(held, c) for c in ("hashes", "counts", "classes"))
        order = np.argsort(hashes, kind="stable")
        hashes, counts, own = (np.append(v[order], 0) for v in (hashes, counts, own))
        at = np.searchsorted(hashes[:-1], words)
        found = np.where(hashes[at] == words, counts[at], 0)
        # An unknown word is in the class of its ending.
        steps = step[contexts // CLASSES, np.where(found > 0, own[at], contexts % CLASSES)]
        rows, sums = add_by_row(rows, {"steps": steps, "words": np.log10(found + PRIOR), "known": (found > 0).astype(np.int64)})
        return pa.Table.from_batches([rows_by_part(rows % parts, {"rows": rows, **sums})])

    def gather(found: pa.Table) -> pa.Table:
        rows, sums = add_by_row(flat(found, "rows"), {c: flat(found, c) for c in ("steps", "words", "known")})
        return pa.table({"row": rows, **sums})

    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, row long, n_tokens long, steps double, words double, known long, rare array<long>, contexts array<short>"
    scored = saved(texts.select("id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(local, schema), "scored")
    asked = scored.where(F.size("rare") > 0).select("row", "rare", "contexts")
    asked = asked.mapInArrow(deal, "part int, rows array<long>, hashes array<long>, contexts array<short>")
    sums = "steps {0}, words {0}, known {1}"
    found = asked.groupBy("part").cogroup(model.words.groupBy("part")).applyInArrow(look_up, f"part int, rows array<long>, {sums.format('array<double>', 'array<long>')}")
    rare = found.groupBy("part").applyInArrow(gather, f"row long, {sums.format('double', 'long')}").toDF("row", "rare_steps", "rare_words", "rare_known")
    total = int(model.follow.sum())
    base = float(np.log10(total + PRIOR * (model.kinds.sum() + 1)))
    both = lambda name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
    return scored.drop("rare", "contexts").join(rare, "row", "left").select(
        "id",
        "n_tokens",
        both("known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (both("words") - F.col("n_tokens") * base).alias("base_score"),
        (both("words") + both("steps")).alias("score"),
    )


def corpus_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learned without the tenth that is held out."""
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = score_texts(read_corpus(spark, folder, "documents"), ~held).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held.alias("held_out"), *scored.columns[1:])
