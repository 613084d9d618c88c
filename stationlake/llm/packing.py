"""Packing tokenized documents into sequences of fixed length with as few sequences as it can.

Documents are tokenized once, cut only where they exceed a sequence, and saved.
Full pieces are sequences by themselves. The others are dealt by hash into
groups of about ``group_pieces`` pieces, and each group is packed on its own: a
first best-fit packing, then local search that moves or exchanges pieces
between underfull sequences so that the sum of squared fill grows and sequences
run empty. A group leaves at most a few underfull sequences, so their share
doesn't grow with the corpus.
"""

from __future__ import annotations

import os
import unicodedata
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.common import read_corpus, saved

PIECES = "id {id}, piece int, start long, length int, ids binary, row long"
VOCABULARY = "word_bpe_49k.json"
"""The vocabulary file that corpus sequences use, in the tokenizer folder."""
CACHED_WORDS = 500_000
"""Words whose ids each Python worker remembers; others are tokenized again."""


class WordIds(dict):
    """Token ids of white-space separated lower-case words, as little-endian 16-bit integers.

    The vocabulary lower-cases, drops white space and never joins words across
    it, so a text's ids are its words' ids in turn.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(".,!?:;")
        if letters.isascii() and letters.isalpha():
            ids = np.array([t.id for t in self.model.tokenize(letters)], self.kind).tobytes()
            if len(letters) < len(word):
                ids += self[word[len(letters) :]]
        else:
            ids = self.whole(word)
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def of(self, text: str) -> np.ndarray:
        """Ids of a whole text. Texts in which words are not independent are tokenized as they are."""
        plain = "<|" not in text and "Σ" not in text and unicodedata.is_normalized("NFC", text)
        if plain and not any(c in text for c in "\x1c\x1d\x1e\x1f"):
            ids = b"".join(map(self.__getitem__, text.lower().split()))
        else:
            ids = self.whole(text)
        return np.frombuffer(ids, self.kind)


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(path)


def tokenized_pieces(
    docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row's token ids and ``end_id``, cut into pieces of ``length``; the last may be shorter.

    A null text is empty: its piece holds the end id alone. ``ids`` are
    little-endian unsigned 32-bit integers; ``row`` tells repeated rows apart.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids, texts, rows = (batch.column(i).slice(at, 500) for i in range(3))
                owner, number, start, size, data = [], [], [], [], []
                for i, text in enumerate(texts.to_pylist()):
                    tokens = np.append(words.of(text or ""), end_id).astype("<u4")
                    for piece, begin in enumerate(range(0, len(tokens), length)):
                        part = tokens[begin : begin + length]
                        owner.append(i)
                        number.append(piece)
                        start.append(begin)
                        size.append(len(part))
                        data.append(part.tobytes())
                columns = [ids.take(pa.array(owner)), pa.array(number, pa.int32()), pa.array(start, pa.int64())]
                columns += [pa.array(size, pa.int32()), pa.array(data, pa.binary()), rows.take(pa.array(owner))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids", "row"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    schema = PIECES.format(id=texts.schema["id"].dataType.simpleString())
    return saved(texts.mapInArrow(cut, schema), "pieces")


class Bins:
    """Underfull sequences of one group, with the pieces of each, sorted by length."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.bins: list[list[tuple[int, int]]] = []
        self.free: list[int] = []

    def best_fit(self) -> None:
        """Longest piece first, each into the sequence it fills best."""
        open_bins: list[tuple[int, int]] = []
        for piece in np.argsort(-self.lengths, kind="stable").tolist():
            size = int(self.lengths[piece])
            at = bisect_left(open_bins, (size, -1))
            if at < len(open_bins):
                room, b = open_bins.pop(at)
            else:
                room, b = self.capacity, len(self.bins)
                self.bins.append([])
                self.free.append(room)
            self.bins[b].append((size, piece))
            self.free[b] = room - size
            if room > size:
                insort(open_bins, (room - size, b))

    def improve(self, width: int = 24) -> None:
        """Local search: empty the emptiest sequences into the others.

        For each underfull sequence, emptiest first, every piece is moved where
        it fits, or exchanged for one or two shorter pieces of a fuller
        sequence whose room it fills better. Each step moves length to the fuller
        sequence, which raises the sum of squared fill, so the search ends: when the ``width`` emptiest sequences
        can give nothing more, or when no packing has fewer sequences.
        """
        fewest = -(-int(self.lengths.sum()) // self.capacity)
        while sum(map(bool, self.bins)) > fewest:
            order = sorted((b for b in range(len(self.bins)) if self.bins[b] and self.free[b]), key=lambda b: -self.free[b])
            changed = False
            for at, low in enumerate(order[:width]):
                fuller = [b for b in order[at + 1 :] if self.free[b]]
                for high in fuller:
                    if not self.bins[low]:
                        break
                    changed |= self._shift(low, high)
            if not changed:
                return

    def _shift(self, low: int, high: int) -> bool:
        """Move as much length as fits from ``low`` to the fuller ``high`` by one move or exchange."""
        room = self.free[high]
        gain, given, taken = 0, None, ()
        back = sorted(self.bins[high])
        for piece in self.bins[low]:
            if gain < piece[0] <= room:
                gain, given, taken = piece[0], piece, ()
            # One for one, and one for two: the shortest lengths to take back that still leave room.
            at = bisect_left(back, (piece[0] - room, -1))
            if at < len(back) and gain < piece[0] - back[at][0]:
                gain, given, taken = piece[0] - back[at][0], piece, (back[at],)
            i, j = 0, len(back) - 1
            while i < j:
                both = back[i][0] + back[j][0]
                if both < piece[0] - room:
                    i += 1
                    continue
                if gain < piece[0] - both:
                    gain, given, taken = piece[0] - both, piece, (back[i], back[j])
                j -= 1
        if given is None:
            return False
        self.bins[low].remove(given)
        self.bins[high].append(given)
        for piece in taken:
            self.bins[high].remove(piece)
            self.bins[low].append(piece)
        self.free[low] += gain
        self.free[high] -= gain
        return True


def place_pieces(pieces: DataFrame, length: int = 2048, group_pieces: int = 8192) -> DataFrame:
    """The sequence and offset of every piece, as (row, piece, sequence_id, offset)."""
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["row", "piece"], ignore_index=True)
        lengths = group["length"].to_numpy()
        short = np.flatnonzero(lengths < length)
        bins = Bins(lengths[short], length)
        bins.best_fit()
        bins.improve()
        number = np.arange(len(group), dtype=np.int64)
        offset = np.zeros(len(group), np.int64)
        for members in bins.bins:
            at, first = 0, short[members[0][1]] if members else 0
            for size, piece in members:
                number[short[piece]], offset[short[piece]] = first, at
                at += size
        # A sequence is named by its first piece: the group in the high bits, the place in the group in the low ones.
        group["sequence_id"] = group["pack_group"] * (1 << 24) + number
        group["offset"] = offset
        return group[["row", "piece", "sequence_id", "offset"]]

    dealt = pieces.select("row", "piece", "length", F.pmod(F.xxhash64("row", "piece"), F.lit(groups)).alias("pack_group"))
    return dealt.groupBy("pack_group").applyInPandas(pack, "row long, piece int, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, **options) -> DataFrame:
    """Training sequences: every piece with its token ids and its place.

    Takes the options of :func:`tokenized_pieces`. Repeated rows and null ids
    are packed like any others; other columns are not read. Returns (id, piece,
    start, length, ids, sequence_id, offset). An empty table gives no sequences.
    """
    pieces = tokenized_pieces(docs, tokenizer_path, length, **options)
    return pieces.join(place_pieces(pieces, length), ["row", "piece"]).drop("row")


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in 2048-token sequences, with a checksum of each piece's ids."""
    pieces = tokenized_pieces(read_corpus(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    sums = pieces.select(
        F.col("id").alias("doc_id"), "piece", "start", F.col("length").cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "row",
    )
    return sums.join(place_pieces(pieces), ["row", "piece"]).drop("row")
