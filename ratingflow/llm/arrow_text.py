"""Whole Arrow text columns as numpy bytes, and the words in them as hashes.

Texts are taken in pieces of about a megabyte, so memory does not grow with a
partition; a longer text is a piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
PIECE_ROWS = 4096

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_LOWER = _BYTE[_LOWER]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_pieces(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets into them) for each piece; null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1
        end = min(max(end, first + 1), first + PIECE_ROWS, len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return run(int(_BASE)), run(pow(int(_BASE), -1, 2**64))


def _words(data: np.ndarray, offsets: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and polynomial (in the bytes, modulo 2**64) of every word, from one running sum over ``data``."""
    inside = ~SPACE[data]
    rows = np.flatnonzero(offsets[1:] > offsets[:-1])
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[offsets[rows]] = inside[offsets[rows]]
    closes[offsets[rows + 1] - 1] = inside[offsets[rows + 1] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    powers, inverse = _powers(1 << max(20, int(len(data) - 1).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTE_LOWER if lower else _BYTE)[data] * powers[:len(data)], out=sums[1:])
    return starts, ends, (sums[ends] - sums[starts]) * inverse[starts]


def word_places(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word, in order; with ``lower``, ASCII letters count as lower case.

    A text longer than a piece is read a piece at a time, and a word that
    crosses from one to the next is put together from its parts.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if len(offsets) > 2 or len(data) <= PIECE_BYTES:
        starts, _, values = _words(data, offsets, lower)
        return mix(values), starts
    found, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    length = 0  # of the word that reaches the end of what has been read
    for at in range(0, len(data), PIECE_BYTES):
        piece = data[at:at + PIECE_BYTES]
        starts, ends, values = _words(piece, np.array([0, len(piece)]), lower)
        whole = False
        if length and len(starts) and starts[0] == 0:
            found[-1][-1:] += values[:1] * np.uint64(pow(int(_BASE), length, 2**64))
            length += int(ends[0])
            whole = ends[0] == len(piece)
            starts, ends, values = starts[1:], ends[1:], values[1:]
        if len(values):
            found.append(values)
            places.append(at + starts)
        if not whole:
            length = int(ends[-1] - starts[-1]) if len(starts) and ends[-1] == len(piece) else 0
    return mix(np.concatenate(found)), np.concatenate(places)


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every word, in order."""
    hashes, starts = word_places(data, offsets, lower)
    return hashes, np.searchsorted(offsets, starts, "right") - 1


def shingles(hashes: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``k`` words within a row, and the place of its first word.

    A row with fewer words, but at least one, has a single shingle of them all.
    """
    n = len(hashes)
    if not n:
        return hashes, np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for j in range(min(k, n)):
        factor = mix(np.uint64([j + 1]))[0] | np.uint64(1)
        total[:n - j] += np.where(rows[j:] == rows[:n - j], hashes[j:] * factor, np.uint64(0))
    full = np.zeros(n, bool)
    full[:max(0, n - k + 1)] = rows[k - 1:] == rows[:max(0, n - k + 1)]
    first = np.ones(n, bool)
    first[1:] = rows[1:] != rows[:-1]
    at = np.flatnonzero(full | (first & ~full))
    return mix(total[at]), at
