"""Vectorised work on the UTF-8 bytes of whole text columns.

Texts arrive as Arrow string columns. They are handled as one byte array per
chunk of whole texts, so hashing words or byte windows costs a few numpy passes
instead of a Python step per word. Chunks hold half a megabyte, which bounds a
worker's memory however many rows an Arrow batch has; only a single longer text
makes a longer chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

#: A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Tab, line feed, vertical tab, form feed, carriage return and space.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: A fixed 64-bit value for each byte, so that hashes agree on every machine.
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240131)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2^64; those that only longer texts need aren't kept."""
    global _powers
    known = _powers
    if len(known[0]) < n:
        size = 1 << (n - 1).bit_length()
        known = tuple(np.concatenate([[np.uint64(1)], np.full(size - 1, x, dtype=np.uint64)]).cumprod(dtype=np.uint64)
                      for x in (_BASE, _INVERSE))
        if size <= 2 * CHUNK_BYTES:
            _powers = known
    return known[0][:n], known[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def chunks(texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, bytes, offsets) for runs of whole texts; a null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if n == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which `span_hashes` takes the hash of any stretch of the bytes."""
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE_VALUES[data] * powers(len(data) + 1)[0][:-1], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start up to its end, equal wherever the bytes are equal."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words split at white space, and each text's range in them (texts + 1 numbers)."""
    gap = np.ones(len(data) + 2, dtype=bool)
    gap[1:-1] = IS_SPACE[data]
    begins = ~gap[1:-1] & gap[:-2]
    ends = ~gap[1:-1] & gap[2:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = ~gap[1:-1][inner]
    ends[inner - 1] = ~gap[1:-1][inner - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)
