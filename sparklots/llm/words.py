"""Words of whole Arrow columns of text as arrays of 64-bit hashes.

Texts are read as the UTF-8 bytes Spark hands over, many documents at a time,
so that splitting and hashing are array operations without a loop over words.
Equal words have equal hashes; different ones collide with odds of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))
#: Words of white-space separated text.
SPACED = ~WHITE_SPACE
#: Words of ASCII digits and letters and of all characters beyond ASCII.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

BLOCK_BYTES = 1_000_000
SLICE_BYTES = 12_000_000
_PIECE = 1 << 18
#: The polynomial hash is safe for words of up to so many bytes; longer ones get a digest.
_LONG_WORD = 256
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20120701).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]


@dataclass
class Words:
    """The words of a run of documents, in order.

    Document i (counted from ``row``) has the words first[i] to first[i + 1];
    word w is data[starts[w]:ends[w]] and hashes to hashes[w].
    """

    row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def document(self) -> np.ndarray:
        """For each word the number of its document."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    @property
    def left(self) -> np.ndarray:
        """For each word how many its document still has, itself included."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))


def word_blocks(
    texts: pa.Array, word_bytes: np.ndarray, fold_case: bool = False, block_bytes: int = BLOCK_BYTES,
    breaks: np.ndarray | None = None,
) -> Iterator[Words]:
    """The words of ``texts``, about ``block_bytes`` of whole documents at a time.

    ``word_bytes`` says for each byte whether it belongs to words. With
    ``fold_case`` the letters A-Z hash as a-z. A null text has no words. ``breaks``
    gives bytes of words a kind: a word also ends between bytes of kinds 1 and 2.
    """
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield _split(
            row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row],
            word_bytes, _FOLDED if fold_case else _VALUES, breaks,
        )
        row = stop


def slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in runs of about ``size`` bytes, to bound what is in memory at once."""
    rows = max(1, batch.num_rows * size // max(batch.nbytes, size))
    for row in range(0, batch.num_rows, rows):
        yield batch.slice(row, rows)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text starts in them."""
    texts = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _split(row, data, offsets, word_bytes, values, breaks) -> Words:
    inside = word_bytes[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    if breaks is not None:
        kinds = breaks[data]
        between = np.flatnonzero(kinds[1:] * kinds[:-1] == 2)
        opens[between + 1] = closes[between] = True
    filled = np.diff(offsets) > 0
    opens[offsets[:-1][filled]] = inside[offsets[:-1][filled]]
    closes[offsets[1:][filled] - 1] = inside[offsets[1:][filled] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = run_hashes(values[data], starts, ends)
    for word in np.flatnonzero(ends - starts > _LONG_WORD):
        letters = data[starts[word] : ends[word]].tobytes()
        folded = letters.lower() if values is _FOLDED else letters
        hashes[word] = int.from_bytes(blake2b(folded, digest_size=8).digest(), "little")
    return Words(row, data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


_UP = _powers(_BASE, 2 * _PIECE)
_DOWN = _powers(pow(_BASE, -1, 2**64), 2 * _PIECE)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of values[starts[i]:ends[i]] for each i; starts ascend."""
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        origin = starts[done]
        stop = max(done + 1, int(np.searchsorted(starts, origin + _PIECE)))
        length = int(ends[done:stop].max() - origin)
        up, down = (_UP, _DOWN) if length < len(_UP) else (
            _powers(_BASE, length + 1), _powers(pow(_BASE, -1, 2**64), length + 1)
        )
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum(values[origin : origin + length] * up[:length], out=sums[1:])
        begin, end = starts[done:stop] - origin, ends[done:stop] - origin
        hashes[done:stop] = (sums[end] - sums[begin]) * down[begin]
        done = stop
    return mixed(hashes)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of polynomial hashes over the whole word."""
    hashes = hashes ^ (hashes >> np.uint64(32))
    hashes = hashes * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` consecutive words, by the run's first word.

    Runs do not stop at the end of a document; callers leave out those that
    start within the last ``size`` - 1 words of one.
    """
    starts = np.arange(max(0, len(hashes) - size + 1))
    return run_hashes(hashes, starts, starts + size)
