"""Vectorised hashing of words and byte windows over whole Arrow batches.

Hashes are polynomials in an odd base modulo 2**64 over random values of the
bytes.  Prefix sums give the hash of any byte range, and multiplying by the
inverse power makes it independent of where the range starts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; bounds the memory of the prefix sums.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes that end a word: ASCII white space, or all ASCII but letters and digits.
WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER_CASE = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that all bits depend on all."""
    h = h + np.uint64((salt * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) % 2**64)
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0 to n of the base, or of its inverse."""
    if len(_powers.get(kind, ())) <= n:
        step = _BASE if kind == "base" else pow(_BASE, -1, 2**64)
        steps = np.full(max(n + 1, SLICE_BYTES + 1), step, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power("base", len(data))[: len(data)], out=out[1:])
    return out


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive 64-bit values."""
    if len(values) < size:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("base", len(values))[: len(values)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * _power("inverse", len(values))[: len(values) - size + 1], size)


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [start, end)."""
    h = (sums[ends] - sums[starts]) * _power("inverse", len(sums))[starts]
    return mix(h + (ends - starts).astype(np.uint64) * np.uint64(_BASE))


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the n + 1 offsets of its rows; null is empty."""
    column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the n + 1 word offsets of the rows.

    A word is a run of bytes other than those marked in ``between``, with A-Z lowered.
    """
    bound = np.zeros(len(data) + 1, bool)
    bound[offsets] = True
    found, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        if end < len(data):  # cut where no word is cut
            cuts = np.flatnonzero(between[data[at + 1 : end]] | bound[at + 1 : end])
            if len(cuts):
                end = at + 1 + int(cuts[-1])
            else:
                rest = np.flatnonzero(between[data[end:]] | bound[end:-1])
                end = end + int(rest[0]) if len(rest) else len(data)
        part = _LOWER_CASE[data[at:end]]
        inside = ~between[part]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | bound[at + 1 : end]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | bound[at + 1 : end]
        first = np.flatnonzero(starts)
        found.append(range_hashes(prefix_sums(part), first, np.flatnonzero(ends) + 1))
        places.append(first + at)
        at = end
    return np.concatenate(found), np.searchsorted(np.concatenate(places), offsets)
