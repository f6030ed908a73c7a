"""Word hashes of whole Arrow columns of text, without a Python object per word.

Words are runs of bytes other than ASCII white space. A word's hash is a polynomial over
its bytes, taken from running sums, so a text of any length costs a few passes over its
bytes.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
SEGMENT = 1 << 18
BASE = 0x9E3779B97F4A7C15 | 5


@cache
def _byte_codes(lower: bool) -> np.ndarray:
    codes = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
    if lower:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    up = np.full(n, BASE, np.uint64)
    down = np.full(n, pow(BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each row starts, with the end last. Null is empty."""
    column = pc.fill_null(column, "")
    if pa.types.is_large_string(column.type):
        kind = np.int64
    else:
        column, kind = column.cast(pa.string()), np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def word_edges(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends (exclusive); no word crosses the start of a row."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = np.concatenate([[False], ~SPACE[data], [False]])
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cut = rows[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    joined = cut[inside[cut] & inside[cut + 1]]
    starts[joined] = ends[joined] = True
    return np.flatnonzero(starts), np.flatnonzero(ends)


def word_hashes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end byte of each word, and the number of each row's first word, with the end last."""
    data, rows = text_bytes(column)
    starts, ends = word_edges(data, rows)
    return span_hashes(data, starts, ends, lower), starts, ends, np.searchsorted(starts, rows)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash of each of the given spans, which must be in order and apart."""
    out = np.empty(len(starts), np.uint64)
    codes = _byte_codes(lower)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + SEGMENT, "right")))
        a, b = int(starts[first]), int(ends[last - 1])
        up, down = _powers(max(SEGMENT, 1 << (b - a - 1).bit_length()))
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(codes[data[a:b]] * up[: b - a], out=total[1:])
        s, e = starts[first:last] - a, ends[first:last] - a
        out[first:last] = (total[e] - total[s]) * down[s]
        first = last
    return mix(out)


def by_bytes(batch: pa.RecordBatch, text: str, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``most`` bytes of text each, at least one row."""
    _, rows = text_bytes(batch[text])
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(rows, rows[first] + most, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last
