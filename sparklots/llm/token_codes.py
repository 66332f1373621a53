"""Directly addressable codes: compact integers with access to any one of them.

An id is split into chunks of 8 bits, lowest first. Level 0 holds the first
chunk of every id, level 1 the second chunk of those that need one, and so on. A
bitmap beside each level says which ids continue, and a directory of running
counts finds an id's place on the next level without decoding its neighbours.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np

MAGIC = b"DAC1"
_HEADER = struct.Struct("<4sIIIQQ")
_RANK_BYTES = 64
_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)


def encode(ids: np.ndarray, keys: np.ndarray, ends: np.ndarray, part: int, number: int) -> bytes:
    """One segment: documents ``keys`` with the ids up to ``ends``, as bytes.

    ``part`` and ``number`` say where the segment stands among all segments.
    """
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        onward = rest >= 256
        bits = np.packbits(onward, bitorder="little")
        counts = np.concatenate([[0], np.cumsum(_ONES[bits], dtype=np.uint32)[_RANK_BYTES - 1 :: _RANK_BYTES]])
        levels.append((
            struct.pack("<Q", len(rest)) + (rest & 255).astype(np.uint8).tobytes()
            + bits.tobytes() + counts.astype("<u4").tobytes()
        ))
        rest = rest[onward] >> 8
    head = _HEADER.pack(MAGIC, part, number, len(levels), len(keys), len(ids))
    return b"".join([
        head, keys.astype("<i8").tobytes(), ends.astype("<u8").tobytes(), *levels
    ])


class Segment:
    """A segment read back: its documents, and any of its ids by place.

    It begins at byte ``at`` of ``content`` and ends before ``stop``.
    """

    def __init__(self, content: bytes, at: int = 0):
        magic, self.part, self.number, levels, documents, self.size = _HEADER.unpack_from(content, at)
        if magic != MAGIC:
            raise ValueError("not a token segment")
        at += _HEADER.size
        self.keys = np.frombuffer(content, "<i8", documents, at)
        self.ends = np.frombuffer(content, "<u8", documents, at + 8 * documents).astype(np.int64)
        at += 16 * documents
        self.levels = []
        for _ in range(levels):
            (count,) = struct.unpack_from("<Q", content, at)
            width = -(-count // 8)
            chunks = np.frombuffer(content, np.uint8, count, at + 8)
            bits = np.frombuffer(content, np.uint8, width, at + 8 + count)
            ranks = np.frombuffer(content, "<u4", width // _RANK_BYTES + 1, at + 8 + count + width)
            self.levels.append((chunks, bits, ranks))
            at += 8 + count + width + 4 * len(ranks)
        self.stop = at

    def token(self, place: int) -> int:
        """The id at ``place``, from one chunk of each level it has."""
        value = 0
        for depth, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[place]) << (8 * depth)
            byte, bit = divmod(place, 8)
            if not bits[byte] >> bit & 1:
                break
            group = byte // _RANK_BYTES
            before = int(_ONES[bits[group * _RANK_BYTES : byte]].sum()) + int(ranks[group])
            place = before + int(_ONES[bits[byte] & ((1 << bit) - 1)])
        return value

    def tokens(self) -> np.ndarray:
        """All ids of the segment."""
        values = np.zeros(0, np.uint32)
        for chunks, bits, _ in reversed(self.levels):
            here = chunks.astype(np.uint32)
            onward = np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)
            here[onward] |= values << 8
            values = here
        return values


def segments(content: bytes) -> Iterator[Segment]:
    """The segments of a file. One byte, a line end, follows each."""
    at = 0
    while at < len(content):
        segment = Segment(content, at)
        yield segment
        at = segment.stop + 1
