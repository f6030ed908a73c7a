"""CRC-32C of many byte strings at once, and the masked form that record files store.

A checksum is linear in the message, so all strings are cut into blocks, the blocks go
through the table side by side, and each block's remainder is then moved on by the number
of bytes after it and added to its string's.
"""

from functools import cache

import numpy as np

POLYNOMIAL = 0x82F63B78
BLOCK = 64
ONES = np.uint32(0xFFFFFFFF)


@cache
def _table() -> np.ndarray:
    """Remainders of all two-byte values."""
    t = np.arange(65536, dtype=np.uint32)
    for _ in range(16):
        t = (t >> np.uint32(1)) ^ np.where(t & np.uint32(1), np.uint32(POLYNOMIAL), np.uint32(0))
    return t


@cache
def _shift(power: int) -> np.ndarray:
    """Four tables of 256 that move a remainder on by 2**power zero bytes."""
    if power:
        return _moved(_shift(power - 1), power - 1)
    x = np.arange(4, dtype=np.uint32)[:, None] * np.uint32(8)
    x = np.arange(256, dtype=np.uint32)[None, :] << x
    for _ in range(8):
        x = (x >> np.uint32(1)) ^ np.where(x & np.uint32(1), np.uint32(POLYNOMIAL), np.uint32(0))
    return x


def _moved(x: np.ndarray, power: int) -> np.ndarray:
    t, byte = _shift(power), np.uint32(255)
    return t[0][x & byte] ^ t[1][x >> np.uint32(8) & byte] ^ t[2][x >> np.uint32(16) & byte] ^ t[3][x >> np.uint32(24)]


def _moved_by(x: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    x = x.copy()
    for power in range(int(n_bytes.max(initial=0)).bit_length()):
        far = np.flatnonzero(n_bytes >> power & 1)
        x[far] = _moved(x[far], power)
    return x


def crc32c(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Checksum of data[edges[i]:edges[i + 1]] for each i."""
    sizes = np.diff(edges)
    blocks = -(-sizes // BLOCK)
    ends = np.cumsum(blocks)
    padded = np.zeros(int(blocks.sum()) * BLOCK, np.uint8)
    for end, a, b in zip((ends * BLOCK).tolist(), edges[:-1].tolist(), edges[1:].tolist()):
        padded[end - b + a : end] = data[a:b]
    columns = padded.view("<u2").reshape(-1, BLOCK // 2).T
    rest, table = np.zeros(len(padded) // BLOCK, np.uint32), _table()
    for column in np.ascontiguousarray(columns):
        rest = table[(rest ^ column) & np.uint32(0xFFFF)] ^ (rest >> np.uint32(16))
    after = np.repeat(ends, blocks) - 1 - np.arange(len(rest))
    rest = np.append(_moved_by(rest, after * BLOCK), np.uint32(0))
    sums = np.where(blocks > 0, np.bitwise_xor.reduceat(rest, ends - blocks), np.uint32(0)) if len(sizes) else rest[:0]
    return sums ^ _moved_by(np.full(len(sizes), ONES), sizes) ^ ONES


def masked(crc: np.ndarray) -> np.ndarray:
    """A checksum rotated and offset, so that checksums of data that holds checksums stay strong."""
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)
