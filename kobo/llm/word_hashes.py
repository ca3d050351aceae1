"""Hash every word of a batch of texts at once, from the batch's own bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: A random 64-bit value for each byte, the same for a letter's two ASCII cases.
BYTE_VALUES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _MULTIPLIER)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


@dataclass
class Words:
    """Words of several texts in a row: ``first[i]:first[i + 1]`` are those of text i.

    ``start`` and ``length`` place each word in ``data``, ``offsets`` each text.
    """

    data: np.ndarray
    start: np.ndarray
    length: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    offsets: np.ndarray


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array, separator: np.ndarray = SPACE) -> Words:
    """Words are the runs of bytes that ``separator`` doesn't mark; A-Z counts as a-z."""
    data, offsets = _bytes(texts)
    inside = ~separator[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    # Words of neighbouring texts touch.
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] |= inside[edges]
    ends[edges - 1] |= inside[edges - 1]
    start = np.flatnonzero(begins)
    length = np.flatnonzero(ends) + 1 - start
    if len(start):
        kept = np.flatnonzero(inside)
        place = np.arange(len(kept)) - np.repeat(np.cumsum(length) - length, length)
        power = np.full(int(length.max()), _MULTIPLIER)
        power[0] = 1
        power = np.cumprod(power, dtype=np.uint64)
        sums = np.add.reduceat(BYTE_VALUES[data[kept]] * power[place], np.cumsum(length) - length)
        hashes = mix(sums + length.astype(np.uint64))
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(data, start, length, hashes, np.searchsorted(start, offsets), offsets)


def pieces(texts: pa.Array, limit: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """(from, to) ranges of the texts with at most ``limit`` bytes, or one text, in each."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    sizes = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(sizes, sizes[begin] + limit, side="right")) - 1)
        yield begin, end
        begin = end
