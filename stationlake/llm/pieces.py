"""Encoding texts with a merge-type SentencePiece vocabulary, and decoding them again.

The symbols of a word are its characters at first. Its agenda holds every pair of neighbours that make a
piece of the vocabulary. The pair with the best score, the leftmost among equals, is merged, its new
neighbours go on the agenda, and so on until the agenda is empty. Characters without a piece
become the pieces of their bytes. No piece goes on after a space that follows another character,
so words are merged by themselves, and each worker remembers those it has seen.

The new words of an Arrow batch are merged together: each has its agenda in a row of one
matrix, and every step merges the best pair of every row. Long words have a heap of their own.
The sentencepiece library encodes the new words too. Where it disagrees, its ids are used, and the row says so.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from stationlake.llm.common import read_corpus
from stationlake.llm.words import slices

VOCABULARY = "piece_bpe_32k.model"
"""The vocabulary file that corpus texts are encoded with, in the tokenizer folder."""
CACHED_WORDS = 400_000
"""Words whose ids each Python worker remembers; others are merged again."""
SPACE = "▁"
SHORT = 32
"""Characters of the longest words that are merged in a matrix."""
WORD = re.compile(f"{SPACE}({SPACE}*[^{SPACE}]*)")


class PieceEncoder:
    """Ids of texts under one vocabulary file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)
        ids = range(self.library.get_piece_size())
        own = [i for i in ids if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        self.ids = {self.library.id_to_piece(i): i for i in own}
        self.cost = {piece: -self.library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = {int(self.library.id_to_piece(i)[1:-1], 16): i for i in ids if self.library.is_byte(i)}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids) or not self.library.normalize("a").startswith(SPACE):
            raise ValueError(f"{path} has no space mark before each word, or pieces that go on after one")
        # Every way to make a piece of two, by the ids of the two. The last entry stands for no piece.
        pairs = {(self.ids[p[:i]], self.ids[p[i:]]): p for p in self.ids for i in range(1, len(p)) if p[:i] in self.ids and p[i:] in self.ids}
        made = sorted((a << 32 | b, self.ids[p], self.cost[p]) for (a, b), p in pairs.items())
        self.pair, self.whole, self.price = (np.array(column) for column in zip(*made, (-1, -1, np.inf)))
        self.symbol = np.full(0x110000, -1)
        for byte in range(128):
            self.symbol[byte] = self.bytes.get(byte, -1)
        for piece in self.ids:
            for char in piece:
                self.symbol[ord(char)] = self.ids.get(char, -1)
        self.words: dict[str, bytes] = {}
        self.corrected: set[str] = set()

    def agenda(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of symbols, the entry of the piece they make."""
        at = np.searchsorted(self.pair[:-1], left << 32 | right)
        return np.where((self.pair[at] == (left << 32 | right)) & (left >= 0) & (right >= 0), at, len(self.pair) - 1)

    def merge_together(self, symbols: np.ndarray) -> np.ndarray:
        """Merge each row of symbols, filled up with -1, until no row has a pair on its agenda."""
        rows, out = np.arange(len(symbols)), symbols.copy()
        waiting = self.agenda(symbols[:, :-1], symbols[:, 1:])
        place = np.arange(symbols.shape[1])
        while len(rows):
            best = np.argmin(self.price[waiting], 1)
            taken = waiting[np.arange(len(rows)), best]
            live = self.whole[taken] >= 0
            out[rows[~live]] = symbols[~live]
            rows, symbols, waiting, best, taken = (a[live] for a in (rows, symbols, waiting, best, taken))
            # Everything after the pair moves up by one place.
            moved = np.minimum(place + (place > best[:, None]), len(place) - 1)
            symbols = np.take_along_axis(symbols, moved, 1)
            symbols[:, -1] = -1
            one = np.arange(len(rows))
            symbols[one, best] = self.whole[taken]
            waiting = np.take_along_axis(waiting, np.minimum(moved[:, :-1], len(place) - 2), 1)
            waiting[:, -1] = len(self.pair) - 1
            for left in (best, np.maximum(best - 1, 0)):
                left = np.minimum(left, len(place) - 2)
                waiting[one, left] = self.agenda(symbols[one, left], symbols[one, left + 1])
        return out

    def merge_alone(self, word: str) -> list[int]:
        """Ids of one word of any length and any characters."""
        cost, symbols, end = self.cost, list(word), len(word)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        agenda = [(cost[pair], i, pair) for i in range(end - 1) if (pair := word[i : i + 2]) in cost]
        heapify(agenda)
        while agenda:
            _, left, piece = heappop(agenda)
            right = after[left]
            if not symbols[left] or right == end or symbols[left] + symbols[right] != piece:
                continue  # one of the two was merged with another neighbour meanwhile
            symbols[left], symbols[right] = piece, ""
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                if (pair := piece + symbols[following]) in cost:
                    heappush(agenda, (cost[pair], left, pair))
            if (previous := before[left]) >= 0 and (pair := symbols[previous] + piece) in cost:
                heappush(agenda, (cost[pair], previous, pair))
        out: list[int] = []
        for symbol in filter(None, symbols):
            if symbol in self.ids:
                out.append(self.ids[symbol])
            else:
                out += [self.bytes[b] for b in symbol.encode()] if self.bytes else [self.library.unk_id()]
        return out

    def merged(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as 32-bit integers."""
        out = [b""] * len(words)
        for at in range(0, len(words), 20_000):
            some = words[at : at + 20_000]
            size = np.array([len(w) for w in some])
            symbols = self.symbol[np.frombuffer("".join(some).encode("utf-32-le"), np.uint32)]
            first = np.cumsum(size) - size
            together = (size <= SHORT) & (np.minimum.reduceat(symbols, first) >= 0)
            width = np.arange(1 + size[together].max(initial=1))
            where = first[together, None] + width
            inside = width < size[together, None]
            found = self.merge_together(np.where(inside, symbols[np.minimum(where, len(symbols) - 1)], -1))
            data = found[found >= 0].astype(np.int32).tobytes()
            ends = 4 * np.cumsum((found >= 0).sum(1))
            for i, begin, end in zip(np.flatnonzero(together).tolist(), [0, *ends.tolist()], ends.tolist()):
                out[at + i] = data[begin:end]
            for i in np.flatnonzero(~together).tolist():
                out[at + i] = np.array(self.merge_alone(some[i]), np.int32).tobytes()
        return out

    def words_of(self, text: str) -> list[str]:
        """The words of a text, each without the space mark before it. Further spaces belong to the word after them."""
        text = self.library.normalize(text)
        return WORD.findall(text) if SPACE * 2 in text else text.split(SPACE)[1:]

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[int]]:
        """Ids of every text, and the number of its words that the library encodes otherwise."""
        found = [self.words_of(text) for text in texts]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
            self.corrected.clear()
        new = sorted((w for w in set().union(*found) if w not in self.words), key=len)
        told = self.library.encode([w.replace(SPACE, " ") for w in new], num_threads=1)  # it puts the first space back
        expected = np.fromiter(chain.from_iterable(told), np.int32).tobytes()
        end = 0
        for word, ids, known in zip(new, self.merged([SPACE + w for w in new]), told, strict=True):
            begin, end = end, end + 4 * len(known)
            if ids != expected[begin:end] and word:  # to the library, a space alone is an empty text
                self.corrected.add(word)
                ids = expected[begin:end]
            self.words[word] = ids
        ids = [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in found]
        return ids, [sum(w in self.corrected for w in words) if self.corrected else 0 for words in found]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self.library.decode([i.tolist() for i in ids]) if ids else []


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def encode_texts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's token ids without begin or end ids, and the text that they decode to.

    A null text is empty and has no ids. Null and repeated ids are encoded like any others. Other
    columns are not read. ``corrected`` counts the words for which the library's ids had to be used.

    Returns (id, ids, decoded, corrected).
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(vocabulary_path)
        for batch in (some for whole in batches for some in slices(whole, 1)):
            ids, corrected = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
            ends = np.cumsum([0, *map(len, ids)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
            columns = [batch.column(0), lists, pa.array(encoder.decode(ids), pa.string()), pa.array(corrected, pa.int32())]
            yield pa.RecordBatch.from_arrays([columns[0].cast(id_type), *columns[1:]], ["id", "ids", "decoded", "corrected"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = to_arrow_type(texts.schema["id"].dataType)
    return texts.mapInArrow(encoded, f"id {texts.schema['id'].dataType.simpleString()}, ids array<int>, decoded string, corrected int")


def encoded_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    found = encode_texts(read_corpus(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return found.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "corrected",
    )
