"""Texts of an Arrow batch as NumPy arrays: bytes, words and hashes without Python loops."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Text handled at once. The arrays made on the way take some 40 bytes per byte of text.
SLICE_BYTES = 2_000_000
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every range, one range after the other."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    ends = np.cumsum(lengths)
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``max_bytes`` bytes of text.

    Yields ``(first row, row after the last, bytes, offsets)``; nulls are empty. A longer
    text makes a run of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        stop = min(stop, len(column))
        yield row, stop, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CHUNK = 8


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes other than ASCII white space: ``(starts, lengths, first word of each text)``.

    The last array has one entry more than there are texts, like ``offsets``.
    """
    space = np.ones(len(data) + 1, bool)
    space[:-1] = _SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    first = offsets[:-1][~space[offsets[:-1]]]
    begins[first] = True
    starts = np.flatnonzero(begins)
    # A word ends at white space, or where the next text begins.
    stops = space.copy()
    stops[offsets] = True
    stops = np.flatnonzero(stops)
    ends = stops[np.searchsorted(stops, starts, "right")]
    return starts, ends - starts, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of every word's bytes, with A-Z lower-cased on request.

    Words are read eight bytes at a time: a round mixes the next eight bytes of all words
    that are long enough into their hashes.
    """
    if lower:
        data = _LOWER[data]
    padded = np.concatenate([data, np.zeros(_CHUNK, np.uint8)])
    eights = np.lib.stride_tricks.sliding_window_view(padded, _CHUNK)
    out = lengths.astype(np.uint64) * _BASE
    alive, at = np.arange(len(starts)), 0
    while len(alive):
        piece = np.ascontiguousarray(eights[starts[alive] + at]).view("<u8").ravel()
        left = lengths[alive] - at
        short = np.minimum(left, _CHUNK).astype(np.uint64)
        keep = np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * short)
        out[alive] = mix(out[alive] * _BASE + (piece & keep))
        alive, at = alive[left > _CHUNK], at + _CHUNK
    return out


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> list[np.ndarray]:
    """Hashes of the distinct runs of ``size`` words of each text, sorted.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    runs = hashes.copy()
    for k in range(1, size):
        runs[:-k or None] = mix(runs[:-k or None] * _BASE + hashes[k:])
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for h in hashes[a:b]:
                whole = mix(whole * _BASE + h)
            out.append(whole)
        else:
            out.append(hashes[:0])
    return out
