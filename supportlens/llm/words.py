"""Splitting whole Arrow text columns into words with array operations.

Both word rules used here separate words by ASCII characters only, so working on
UTF-8 bytes gives exactly the words that working on characters would give.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

#: Letters, digits and everything outside ASCII form words (after lower-casing).
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
#: Everything but ASCII white space forms words.
NON_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))


class Words(NamedTuple):
    """The words of several texts in a row; text ``i`` has ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray


def text_slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[pa.Array]:
    """``texts`` in consecutive slices of about ``max_bytes`` UTF-8 bytes; null becomes empty.

    A text is never cut, so one longer text forms a slice of its own. An empty
    array gives one empty slice.
    """
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while True:
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop
        if start >= len(texts):
            return


def split_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = True) -> Words:
    """The words of each text (no nulls), as maximal runs of ``word_bytes``; ``lower`` lower-cases A-Z first."""
    texts = texts.cast(pa.binary())
    n = len(texts)
    if n == 0:
        return Words(pa.array([], pa.binary()), np.zeros(1, np.int64))
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    data = _LOWER[raw] if lower else raw
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    word_offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts + 1, out=word_offsets[1:])
    values = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(word_offsets), pa.py_buffer(data[inside])])
    return Words(values, np.searchsorted(starts, bounds))


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash per word, the same in every process."""
    if not len(words):
        return np.zeros(0, np.uint64)
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    starts, lengths = offsets[:-1] - offsets[0], np.diff(offsets)
    powers = np.cumprod(np.full(int(lengths.max()), 0x5851F42D4C957F2D, np.uint64))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(_BYTE_HASHES[data] * powers[place], starts) + lengths.astype(np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: pa.Array, size: int, word_bytes: np.ndarray = NON_SPACE) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words.

    A text of fewer words, but not none, has its whole word sequence as its
    only shingle; a text without words has an empty set.
    """
    words = split_words(texts, word_bytes)
    hashed, offsets = word_hashes(words.values), words.offsets
    rolled = np.full(max(0, len(hashed) - size + 1), size, np.uint64)
    for i in range(size):
        rolled = mix(rolled * np.uint64(0x9E3779B97F4A7C15) + hashed[i:i + len(rolled)])
    sets = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= size:
            sets.append(np.unique(rolled[start:end - size + 1]))
        elif end > start:
            short = np.full(1, end - start, np.uint64)
            for h in hashed[start:end]:
                short = mix(short * np.uint64(0x9E3779B97F4A7C15) + h)
            sets.append(short)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


_BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
