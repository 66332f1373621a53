"""A filter of fixed size that tells which hashes occur more than once in a corpus.

Most runs of words occur once and can match nothing. Finding them first keeps
them out of every later shuffle. The filter has one bit for each range of
hashes: a clear bit means that no hash of the range is repeated, so nothing
that is repeated is ever missed. The fuller it gets, the more single hashes
pass; later steps compare exactly and only have more to do.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklots.llm.words import slices

#: Each filter takes 2^26 bits, 8 MB, whatever the size of the corpus.
CELL_BITS = 26


class RepeatFilter:
    """Tests hashes against the bits of the repeated ones."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def test(self, hashes: np.ndarray) -> np.ndarray:
        cells = hashes >> np.uint64(64 - CELL_BITS)
        return (self.bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1) > 0


def repeat_filters(
    texts: DataFrame, hashes: Callable[[pa.Array], Iterator[np.ndarray]], counts: tuple[int, ...]
) -> list[RepeatFilter]:
    """For each of ``counts`` a filter of the hashes that occur at least so often.

    ``texts`` has the one column text, ``hashes`` turns a batch of texts into
    arrays of hashes. Hashes travel in packed arrays, one for each range and batch,
    and the ranges are counted apart from each other.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    range_bits = min(16, max(4, math.ceil(math.log2(size / 2**20 + 1))))
    cells = 1 << (CELL_BITS - range_bits)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begins = np.arange(1 << range_bits, dtype=np.uint64) << np.uint64(64 - range_bits)
        for batch in chain.from_iterable(map(slices, batches)):
            found = np.concatenate([np.zeros(0, np.uint64), *hashes(batch.column("text"))])
            found.sort()
            edges = np.append(np.searchsorted(found, begins), len(found))
            found >>= np.uint64(32 - range_bits)
            packed = found.astype(np.uint32)
            filled = np.flatnonzero(np.diff(edges))
            yield pa.record_batch({
                "range": pa.array(filled, pa.int32()),
                "hashes": pa.array(
                    [packed[edges[r] : edges[r + 1]].tobytes() for r in filled], pa.binary()
                ),
            })

    def count(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_py(), np.uint32) for x in table.column("hashes")]
        found = np.sort(np.concatenate(parts))
        bitmaps = []
        for least in counts:
            often = found[least - 1 :][found[least - 1 :] == found[: len(found) - least + 1]]
            flags = np.zeros(cells, bool)
            flags[often >> np.uint32(32 - (CELL_BITS - range_bits))] = True
            bitmaps.append(zlib.compress(np.packbits(flags, bitorder="little").tobytes(), 1))
        return pa.table({"range": table.column("range")[:1], "bitmaps": pa.array([bitmaps], pa.list_(pa.binary()))})

    bits = [np.zeros(1 << (CELL_BITS - 3), np.uint8) for _ in counts]
    counted = (
        texts.mapInArrow(pack, "range int, hashes binary")
        .groupBy("range")
        .applyInArrow(count, "range int, bitmaps array<binary>")
    )
    for row in counted.toLocalIterator():
        for whole, part in zip(bits, row["bitmaps"], strict=True):
            whole[row["range"] * cells // 8 : (row["range"] + 1) * cells // 8] = np.frombuffer(
                zlib.decompress(part), np.uint8
            )
    return [RepeatFilter(b) for b in bits]
