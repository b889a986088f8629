"""Words of whole text batches as numpy arrays.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Everything works on the UTF-8 bytes of a
batch at once; no Python code runs per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20  # text handled at once; only a single longer text exceeds it
_LONG_WORD = 64

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32  # A-Z
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


class Words(NamedTuple):
    data: np.ndarray  # the texts' bytes, one after the other
    start: np.ndarray  # of each word in data
    end: np.ndarray
    hash: np.ndarray  # 64 bits of each word
    first: np.ndarray  # index of each row's first word, and the number of words at the end
    offset: np.ndarray  # of each row's text in data, and the length of data at the end


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``SLICE_BYTES`` of text, or one row."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        total = np.cumsum(size.to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + SLICE_BYTES, side="right")))
            yield batch.slice(at, to - at)
            at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins; a null text is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offset = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offset[-1] == offset[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offset[0] : offset[-1]], offset - offset[0]


def split_words(texts: pa.Array, fold_case: bool = False, kinds: np.ndarray | None = None) -> Words:
    """The words of each text. ``fold_case`` lower-cases A-Z, and nothing else.

    ``kinds`` gives each byte a kind; words are also cut between kinds 1 and 2.
    """
    data, offset = text_bytes(texts)
    if fold_case:
        data = _FOLD[data]
    inside = ~_IS_SPACE[data]
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[offset] = True
    if kinds is not None:
        kind = kinds[data]
        breaks[1:-1] |= kind[1:] + kind[:-1] == 3
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | breaks[1:-1]
    ends[:-1] &= ~inside[1:] | breaks[1:-1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, start, end, _hashes(data, start, end), np.searchsorted(start, offset), offset)


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Eight bytes of every word at a time; very long words go one by one."""
    length = end - start
    out = mix(length.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    if not len(out):
        return out
    eights = np.ndarray(len(data), dtype="<u8", buffer=np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    left = np.flatnonzero(length <= _LONG_WORD)
    at = 0
    while len(left):
        rest = np.minimum(length[left] - at, 8)
        out[left] = mix(out[left] ^ (eights[start[left] + at] & _LOW_BYTES[rest]))
        at += 8
        left = left[length[left] > at]
    for i in np.flatnonzero(length > _LONG_WORD):
        digest = hashlib.blake2b(data[start[i] : end[i]].tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``size`` words, and where each row's begin.

    A row with fewer words has one shingle, its whole sequence; a row without
    words has none. ``words`` and ``first`` are those of ``Words``.
    """
    n = np.diff(first)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    begins = np.concatenate([[0], np.cumsum(count)])
    at = np.repeat(first[:-1] - begins[:-1], count) + np.arange(begins[-1])
    last = np.repeat(first[1:], count)
    out = np.zeros(len(at), dtype=np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for i in range(size):
        out = mix(out + np.where(at + i < last, padded[at + i], np.uint64(0)))
    return out, begins
