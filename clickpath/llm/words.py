"""Hashes of the words and shingles of whole text columns, computed in NumPy over Arrow buffers.

Words are runs of bytes other than space and U+0009 to U+000D, with A-Z lower-cased. All hashes are
64 bits wide and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit multipliers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


_CODES = constants(256, 7)
_CODES[65:91] = _CODES[97:123]


def blocks(texts: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, bounds)`` of groups of whole texts of about ``size`` bytes; null is empty.

    A longer text is a group of its own, so memory follows the longest text, not the batch.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        yield first, last, raw[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def word_hashes(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(hashes, starts, ends, first)``: words with their byte positions, and each text's first word.

    ``first`` has one entry more than there are texts, so text i has words first[i] to first[i + 1].
    """
    if not len(raw):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(bounds), np.int64)
    solid = ~_SPACE[raw]
    border = np.zeros(len(raw) + 1, bool)
    border[bounds] = True
    starts = np.flatnonzero(solid & np.concatenate(([True], ~solid[:-1] | border[1:-1])))
    ends = np.flatnonzero(solid & np.concatenate((~solid[1:] | border[1:-1], [True]))) + 1
    first = np.searchsorted(starts, bounds)
    if not len(starts):
        return np.empty(0, np.uint64), starts, ends, first
    lengths = ends - starts
    letters = _CODES[raw[solid]]
    heads = np.cumsum(lengths) - lengths
    places = np.arange(len(letters)) - np.repeat(heads, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), 0x9E3779B97F4A7C15 | 1, np.uint64))
    return mix(np.add.reduceat(letters * powers[places], heads)), starts, ends, first


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int = 5) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has one shingle, its whole sequence; a text without words has none.
    """
    factors = constants(width, 11)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    full = np.zeros(len(words), np.uint64)
    for k in range(width):
        full += padded[k:k + len(words)] * factors[k]
    full = mix(full)
    sets = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - start >= width:
            one = np.sort(full[start:end - width + 1])
            sets.append(one[np.concatenate(([True], one[1:] != one[:-1]))])
        elif end > start:
            sets.append(mix((words[start:end] * factors[:end - start]).sum(dtype=np.uint64, keepdims=True)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
