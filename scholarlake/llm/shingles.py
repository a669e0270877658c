"""Word hashes and shingle sets of many texts at once, over Arrow's text buffers.

Words are runs of anything but ASCII white space; A-Z count as a-z. All
arithmetic is modulo 2**64, so equal words hash equally on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WIDTH = 5  # words in a shingle
BLOCK = 1 << 20  # bytes of text handled at once; working arrays take about fifty times that

_rng = np.random.default_rng(20_240_229)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype="u8")
_BYTE[[9, 10, 11, 12, 13, 32]] = 0  # white space
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse
_PLACE = _rng.integers(1, 1 << 63, WIDTH + 1, dtype="u8") | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, "u8")
    powers[0] = 1
    return np.multiply.accumulate(powers)


def word_hashes(texts: pa.Array, prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text where its words start.

    The second array has one more entry than there are texts. A null text
    has no words. With ``prefix`` only so many first bytes of a word count.
    """
    texts = pa.array(texts.fill_null(""), pa.large_string())
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], "i8", n + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", "u1")[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return np.empty(0, "u8"), np.zeros(n + 1, "i8")
    values = _BYTE[data]
    printed = values != 0
    begins = printed.copy()
    begins[1:] &= ~printed[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = printed[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, "u8"), np.zeros(n + 1, "i8")
    if prefix:
        place = np.arange(len(data)) - starts[np.maximum(np.cumsum(begins) - 1, 0)]
        values[place >= prefix] = 0
    # A polynomial in the place in the data, divided by the power at the word's start.
    values *= _powers(_BASE, len(data))
    hashes = np.add.reduceat(values, starts)
    hashes *= _powers(pow(_BASE, -1, 1 << 64), len(data))[starts]
    return mix(hashes), np.searchsorted(starts, offsets)


def blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of whole texts with about BLOCK bytes each, to bound memory."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + BLOCK)))
        yield texts.slice(start, end - start)
        start = end


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted without repeats; for short arrays faster than numpy's own."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text.

    A text of fewer than WIDTH words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    for block in blocks(texts):
        words, bounds = word_hashes(block)
        runs = np.zeros(max(0, len(words) - WIDTH + 1), "u8")
        for k in range(WIDTH):
            runs += words[k:len(runs) + k] * _PLACE[k]
        runs = mix(runs)
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start >= WIDTH:
                yield distinct(runs[start:end - WIDTH + 1])
            elif end > start:
                own = (words[start:end] * _PLACE[:end - start]).sum(dtype="u8", keepdims=True)
                yield mix(own + _PLACE[WIDTH:] * np.array([end - start], "u8"))
            else:
                yield np.empty(0, "u8")
