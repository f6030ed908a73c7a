"""Text normalisation by a SentencePiece model's compiled character map, with source offsets.

The map is a double-array trie from byte strings to replacements. Normalising replaces the
longest prefix that the map knows, again and again, and keeps a character that it doesn't
know. Each byte of the result remembers the byte of the text it came from, so whatever is
found in the normalised text can be pointed to in the original.
"""

import re
import struct

import numpy as np

MARK = "▁"


def fields(message: bytes) -> dict[int, bytes | int]:
    """Top-level fields of a serialized protocol buffer; of repeated ones, the last."""

    def number(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            value |= (message[at] & 127) << shift
            shift += 7
            at += 1
            if message[at - 1] < 128:
                return value, at

    at, found = 0, {}
    while at < len(message):
        tag, at = number(at)
        if tag & 7 == 0:
            found[tag >> 3], at = number(at)
        else:
            size, at = number(at) if tag & 7 == 2 else ({1: 8, 5: 4}[tag & 7], at)
            found[tag >> 3] = message[at : at + size]
            at += size
    return found


def replacements(compiled: bytes) -> dict[str, str]:
    """All entries of a compiled map: trie size, trie units, then zero-ended replacement texts."""
    if not compiled:
        return {}
    (size,) = struct.unpack_from("<I", compiled)
    units = np.frombuffer(compiled, "<u4", size // 4, 4)
    texts = compiled[4 + size :]
    jump = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
    labels = np.arange(1, 256)
    found, open_nodes = {}, [(b"", jump(int(units[0])))]
    while open_nodes:
        prefix, node = open_nodes.pop()
        at = node ^ labels
        ok = at < len(units)
        hits = labels[ok][(units[at[ok]] & 0x800000FF) == labels[ok]]
        for label in hits:
            unit = int(units[node ^ int(label)])
            child, key = (node ^ int(label)) ^ jump(unit), prefix + bytes([label])
            if unit >> 8 & 1:
                start = int(units[child]) & 0x7FFFFFFF
                found[key.decode()] = texts[start : texts.index(b"\0", start)].decode()
            open_nodes.append((key, child))
    return found


class Normalizer:
    """Does what a model's normalisation settings say: character map, white space, leading mark."""

    def __init__(self, model: bytes):
        spec = fields(fields(model).get(3, b""))
        self.map = replacements(spec.get(2, b""))
        self.prefix = bool(spec.get(3, 1))
        self.squeeze = bool(spec.get(4, 1))
        keys = sorted(self.map, key=len, reverse=True)
        self.known = re.compile("|".join(map(re.escape, keys))) if keys else None

    def changes(self, text: str) -> bool:
        """Whether more happens to ``text`` than marks for spaces and a leading mark."""
        return self.squeeze or MARK in text or bool(self.known and self.known.search(text))

    def text(self, text: str) -> str:
        """The normalised text alone."""
        if self.known or self.squeeze:
            return self.aligned(text)[0]
        return (MARK if self.prefix and text else "") + text.replace(" ", MARK)

    def aligned(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes, and its end, the byte of ``text`` it came from.

        All bytes of a replacement point to the start of what they replace.
        """
        out, source, at, byte = [], [], 0, 0

        def keep(part: str, start: int) -> None:
            raw = np.frombuffer(part.encode(), np.uint8)
            out.append(part.replace(" ", MARK))
            source.append(np.repeat(np.arange(start, start + len(raw)), np.where(raw == 32, 3, 1)))

        for m in self.known.finditer(text) if self.known else ():
            keep(text[at : m.start()], byte)
            byte += len(text[at : m.start()].encode())
            new = self.map[m[0]].replace(" ", MARK)
            out.append(new)
            source.append(np.full(len(new.encode()), byte))
            at, byte = m.end(), byte + len(m[0].encode())
        keep(text[at:], byte)
        end = len(text.encode())
        whole, origin = "".join(out), np.concatenate(source)
        if self.squeeze:
            whole, origin, end = _squeezed(whole, origin, end)
        if self.prefix and whole:
            whole, origin = MARK + whole, np.concatenate([np.full(3, origin[0]), origin])
        return whole, np.append(origin, end).astype(np.int64)


def _squeezed(text: str, origin: np.ndarray, end: int) -> tuple[str, np.ndarray, int]:
    """Without marks at both ends, and with one mark for each run of them."""
    keep = np.ones(len(origin), bool)
    raw = text.encode()
    for m in re.finditer(b"(?:%s)+" % MARK.encode(), raw):
        inner = m.start() > 0 and m.end() < len(raw)
        keep[m.start() + 3 * inner : m.end()] = False
        if m.end() == len(raw) and m.start() < m.end():
            end = int(origin[m.start()])
    return bytes(np.frombuffer(raw, np.uint8)[keep]).decode(), origin[keep], end
