"""Word hashes of whole Arrow text columns, without a Python loop over rows.

A word is a run of bytes other than space and the controls 9 to 13; A-Z count
as a-z.  The hash of a word depends on nothing but its bytes, so it is the same
in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
#: Texts are worked on in pieces of about this many bytes, to bound memory.
PIECE_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_FOLDED_BYTE = _BYTE[_LOWER]
_PLACE = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)) | np.uint64(1)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 to the 64th."""
    inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
    return np.cumprod(np.full(n, _ODD)), np.cumprod(np.full(n, inverse))


class Piece(NamedTuple):
    """Some neighbouring rows: their bytes and where each row begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """The words of a piece, row after row; row r has the words
    rows[r]:rows[r + 1].  start and end are places in the piece's bytes."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    rows: np.ndarray


def pieces(texts: pa.Array, most: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a text column into runs of rows of about ``most`` bytes; a row is
    never cut, and a null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield Piece(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, byte: np.ndarray = _BYTE) -> np.ndarray:
    """Hash the bytes of each span start:end."""
    up, down = _powers(1 << int(len(data)).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.multiply(byte[data], up[: len(data)], out=total[1:])
    np.cumsum(total, out=total)
    return mix((total[end] - total[start]) * down[start])


def words(piece: Piece) -> Words:
    """Find and hash every word of a piece."""
    data, offsets = piece.data, piece.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64))
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside & (edge[:-1] | np.r_[True, ~inside[:-1]]))
    end = np.flatnonzero(inside & (edge[1:] | np.r_[~inside[1:], True])) + 1
    hashes = span_hashes(data, start, end, _FOLDED_BYTE)
    return Words(hashes, start, end, np.searchsorted(start, offsets))


def shingles(found: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, row after row, and where each row
    begins.  A row with fewer words has its whole sequence as one run, a row
    without words has none."""
    n = np.diff(found.rows)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    rows = np.r_[0, np.cumsum(counts)]
    first = np.repeat(found.rows[:-1] - rows[:-1], counts) + np.arange(rows[-1])
    runs = np.zeros(len(found.hashes) + size, np.uint64)
    for k in range(size):
        runs[: max(len(found.hashes) - k, 0)] += found.hashes[k:] * _PLACE[k]
    # A run must not take in words of the next row.
    for r in np.flatnonzero((n > 0) & (n < size)):
        own = found.hashes[found.rows[r] : found.rows[r + 1]]
        runs[found.rows[r]] = (own * _PLACE[: len(own)]).sum() + np.uint64(len(own))
    total = runs[first]
    return mix(total), rows


def bare(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One array, however the column came."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
