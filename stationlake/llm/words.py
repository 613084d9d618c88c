"""Words of whole texts as 64-bit hashes, computed on Arrow buffers without a Python object per word.

A word is a run of bytes other than space and tab to carriage return. Equal
words have equal hashes in every process and on every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
"""Bytes hashed at once; bounds the scratch memory for texts of any length."""

SLICE_BYTES = 1 << 23
"""Text of the rows that a task works on at once."""
ENDINGS = 256
"""Word endings that are told apart."""

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**64, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


@lru_cache(maxsize=2)
def powers(bits: int) -> np.ndarray:
    """The first ``2 ** bits`` powers of the hash base."""
    out = np.full(1 << bits, _BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and where each text begins; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def slices(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch of rows so that each slice has about SLICE_BYTES of text, or one longer text (column number ``text``)."""
    _, starts = text_buffer(batch.column(text))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def _block_ends(data: np.ndarray, starts: np.ndarray) -> list[int]:
    """Cuts of the buffer near every BLOCK_BYTES that divide no word."""
    ends, at = [], 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        text_end = int(starts[np.searchsorted(starts, end)]) if end < len(data) else len(data)
        while end < text_end:
            gap = np.flatnonzero(_SPACE[data[end : min(end + 65536, text_end)]])
            if len(gap):
                end += int(gap[0])
                break
            end = min(end + 65536, text_end)
        ends.append(end)
        at = end
    return ends


def word_hashes(column: pa.Array, fold_case: bool = False, endings: bool = False) -> tuple[np.ndarray, ...]:
    """Hash of every word of every text, and the offsets of each text's words (one more than texts).

    ``fold_case`` treats A-Z as a-z and changes no other character.
    ``endings`` adds a third array: a number below ENDINGS for the last three bytes of each word.
    """
    data, starts = text_buffer(column)
    codes = _FOLDED_CODES if fold_case else _BYTE_CODES
    hashes, begins, tails, at = [], [], [], 0
    for end in _block_ends(data, starts):
        block = data[at:end]
        solid = ~_SPACE[block]
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        own = starts[np.searchsorted(starts, at) : np.searchsorted(starts, end)] - at
        first[own] = solid[own]
        begin = np.flatnonzero(first)
        if len(begin):
            letters = block[solid]
            place = np.flatnonzero(first[solid])
            length = np.diff(np.append(place, len(letters)))
            within = np.arange(len(letters)) - np.repeat(place, length)
            power = powers(max(12, int(length.max()).bit_length()))
            hashes.append(np.add.reduceat(codes[letters] * power[within], place))
            begins.append(begin + at)
            if endings:
                last = place + length - 1
                tail = [codes[letters[np.maximum(last - i, place)]] * np.uint64(2 * i + 3) for i in range(3)]
                tails.append((mix(tail[0] + tail[1] + tail[2]) % np.uint64(ENDINGS)).astype(np.int32))
        at = end
    join = lambda arrays, kind: np.concatenate(arrays) if arrays else np.zeros(0, kind)
    found = mix(join(hashes, np.uint64)), np.searchsorted(join(begins, np.int64), starts)
    return (*found, join(tails, np.int32)) if endings else found


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes; entry i starts at word i."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    factors = powers(12)[1 : size + 1]
    out = words[:n] * factors[0]
    for i in range(1, size):
        out += words[i : i + n] * factors[i]
    return mix(out)


def sequence_hash(words: np.ndarray) -> int:
    """One hash of a whole word sequence."""
    power = powers(max(12, len(words).bit_length()))
    return int(mix(np.array([np.sum(words * power[: len(words)]) + np.uint64(len(words))], np.uint64))[0])
