"""Words of many texts at once, as numpy arrays over the bytes of an Arrow string column.

Word and word-sequence hashes are 64-bit polynomials taken from running sums, so their cost does
not depend on the length of a sequence. They depend on the bytes alone and are the same in every
process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

# Letters and digits, and every byte of characters outside ASCII.
ALNUM_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_byte_codes = np.random.RandomState(7).randint(1, 2**62, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, 1 << 20)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table)
    return _powers[0][:n], _powers[1][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used on its own."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_chunks(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of rows of about ``max_bytes``; a longer text stays whole.

    Yields the first row, the row after the last, their bytes, and where each text begins in
    them (one more entry than rows). A null counts as an empty text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, ...]:
    """Start and end of each word in ``data``, and the first word of each text (and the total)."""
    n = len(data)
    flags = np.zeros(n + 2, bool)
    flags[1:-1] = inside[data]
    begins, ends = flags[1:-1] & ~flags[:-2], flags[1:-1] & ~flags[2:]
    edges = bounds[(bounds > 0) & (bounds < n)]
    begins[edges] = flags[1:-1][edges]
    ends[edges - 1] = flags[1:-1][edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes[data] * power[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def sequence_sums(hashes: np.ndarray) -> np.ndarray:
    """Running sums from which ``sequence_hashes`` takes the hash of any run of words."""
    power, _ = _power_tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[:-1], out=sums[1:])
    return sums


def sequence_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    _, inverse = _power_tables(len(sums))
    return mixed((sums[ends] - sums[starts]) * inverse[starts])
