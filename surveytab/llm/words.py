"""Hashes of words and shingles for whole Arrow batches of texts, in NumPy.

Words are runs of anything but ASCII white space; A-Z count as a-z. The hash of
a word is a polynomial in its bytes modulo 2**64, so one running sum over all
bytes of a batch gives the hash of every word in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text looked at together; a longer text comes alone, and its words are hashed block by block.
CHUNK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C13
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.random.default_rng(1).integers(1, 2**64, 256, np.uint64)
_CODES[65:91] = _CODES[97:123]
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base, and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        bases = np.full(max(n, CHUNK_BYTES), _BASE, np.uint64), np.full(max(n, CHUNK_BYTES), pow(_BASE, -1, 2**64), np.uint64)
        for base in bases:
            base[0] = 1
        _powers = np.cumprod(bases[0]), np.cumprod(bases[1])
    return _powers[0][:n], _powers[1][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows, their bytes and where each text begins and ends in them; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + CHUNK_BYTES, "right")) - 1)
        yield slice(row, stop), data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def _sum(data: np.ndarray) -> int:
    """The polynomial of the bytes, the first of them with the power 0."""
    return int((_CODES[data] * _powers_to(len(data))[0]).sum())


def _long_text_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of every word of one text, of which a block is looked at at a time.

    A word may go on in the next block, or through several: what is known of it
    is carried over.
    """
    found, carried, length = [], 0, 0
    for start in range(0, len(data), CHUNK_BYTES):
        block = data[start:start + CHUNK_BYTES]
        spaces = np.flatnonzero(_SPACE[block])
        first = int(spaces[0]) if len(spaces) else len(block)
        if length:
            carried = (carried + _sum(block[:first]) * pow(_BASE, length, 2**64)) % 2**64
            length += first
            if first == len(block):
                continue
            found.append(mixed(np.array([carried], np.uint64)))
            block, spaces = block[first:], spaces - first
        last = int(spaces[-1]) + 1 if len(spaces) else 0
        found.append(word_hashes(block[:last], np.array([0, last]))[0])
        carried, length = _sum(block[last:]), len(block) - last
    if length:
        found.append(mixed(np.array([carried], np.uint64)))
    return np.concatenate(found)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and at which word each text begins and ends."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    if len(data) > CHUNK_BYTES and len(bounds) == 2:
        hashes = _long_text_hashes(data)
        return hashes, np.array([0, len(hashes)])
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, lasts = np.flatnonzero(begins), np.flatnonzero(ends)
    power, inverse = _powers_to(len(data))
    sums = np.cumsum(_CODES[data] * power)
    hashes = sums[lasts]
    hashes[starts > 0] -= sums[starts[starts > 0] - 1]
    return mixed(hashes * inverse[starts]), np.searchsorted(starts, bounds)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words, sorted; fewer words make one run, none make none."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    runs = np.full(len(hashes) - size + 1, size, np.uint64)
    for start in range(0, len(runs), CHUNK_BYTES):
        part = runs[start:start + CHUNK_BYTES]
        for i in range(size):
            part[:] = mixed(part + hashes[start + i:start + i + len(part)])
    runs.sort()
    return runs[np.append(True, runs[1:] != runs[:-1])]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The shingles of each text."""
    for _, data, bounds in chunks(texts):
        hashes, first = word_hashes(data, bounds)
        for a, b in zip(first[:-1], first[1:]):
            yield shingles(hashes[a:b], size)
