"""Word shingles of many texts at once, as sorted sets of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
# A random number for each byte value, equal for A-Z and a-z.
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES[65:91] = _VALUES[97:123]
BLOCK = 4_000_000


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in joined texts, and the number of words before each text's end."""
    apart = _SPACE[data]
    begins = ~apart
    begins[1:] &= apart[:-1]
    begins[ends[:-1][ends[:-1] < len(data)]] |= ~apart[ends[:-1][ends[:-1] < len(data)]]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(ends), int)
    lengths = np.diff(np.r_[starts, len(data)])
    powers = np.cumprod(np.full(int(lengths.max()), _FACTOR))
    values = _VALUES[data] * powers[np.arange(starts[0], len(data)) - np.repeat(starts, lengths)] if not starts[0] else (
        np.r_[np.zeros(starts[0], np.uint64),
              _VALUES[data[starts[0] :]] * powers[np.arange(starts[0], len(data)) - np.repeat(starts, lengths)]]
    )
    values[apart] = 0
    return mixed(np.add.reduceat(values, starts)), np.searchsorted(starts, ends)


def _blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts:
        block.append(text.as_buffer() if text.is_valid else b"")
        size += len(block[-1])
        if size >= BLOCK:
            yield block
            block, size = [], 0
    yield block


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text (UTF-8 bytes) the sorted distinct hashes of its shingles of ``words`` words.

    A-Z count as a-z and ASCII white space parts words. A shorter text is one shingle, a text
    without words has none."""
    for block in _blocks(texts):
        data = np.frombuffer(b"".join(block), np.uint8)
        hashes, ends = _word_hashes(data, np.cumsum([len(t) for t in block], dtype=int))
        sums = np.full(max(0, len(hashes) - words + 1), words, np.uint64)
        for k in range(words):
            sums = sums * _FACTOR + hashes[k : len(hashes) - words + 1 + k] if len(sums) else sums
        sums = mixed(sums)
        start = 0
        for end in ends:
            if end - start >= words:
                yield np.unique(sums[start : end - words + 1])
            elif end > start:
                whole = np.uint64(end - start)
                for value in hashes[start:end]:
                    whole = mixed(np.array([whole * _FACTOR + value]))[0]
                yield np.array([whole], np.uint64)
            else:
                yield np.zeros(0, np.uint64)
            start = end
