"""Token ids of a corpus as binary files with direct access to every token.

Documents are put in order by a range partitioning, tokenised where they land,
and written in segments of about a million ids, several to a file, by Spark's own
file writer: to any store Spark can write to, committed as a whole, and safe when
a task is run twice. The layout of a segment is in ``token_codes``.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparklots.llm.tables import stored
from sparklots.llm.token_codes import encode, segments
from sparklots.llm.words import SPACED, WHITE_SPACE, Words, word_blocks

SEGMENT_TOKENS = 1_000_000
#: A file is read whole, so it stays at some 20 MB.
SEGMENTS_PER_FILE = 8
#: What stands for a missing key in the files.
NO_KEY = -(2**63)
#: Pieces of text whose ids a task keeps at hand, at most.
KNOWN_PIECES = 500_000
ENCODED_AT_ONCE = 2_000
#: Between a plain letter (1) and one of these marks (2) every word tokenizer
#: splits. The apostrophe and the signs of special tokens are left out.
_KINDS = np.full(256, 3, np.uint8)
_KINDS[list(string.ascii_letters.encode())] = 1
_KINDS[list(b".,;:!?$%&*#()")] = 2
_KINDS[WHITE_SPACE] = 0


class WordEncoder:
    """Token ids by way of the distinct words of a text.

    For tokenizers that drop white space and never join what it separates: the
    ids of a text are then those of its words one after the other, and each
    word needs to be encoded only once.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self._forget()

    def _forget(self) -> None:
        #: Hashes of the known pieces, ascending, and the number of each.
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        #: Piece n has the ids from ends[n] to ends[n + 1].
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array, end: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For some texts at a time: the first one's row, their ids, and where each text ends.

        ``end`` is appended to every text.
        """
        for block in word_blocks(texts, SPACED, breaks=_KINDS):
            pieces, one, which = np.unique(block.hashes, return_index=True, return_inverse=True)
            order = self._numbers(block, pieces, one)[which]
            lengths = self.ends[order + 1] - self.ends[order]
            edges = np.concatenate([[0], np.cumsum(lengths)])
            source = np.arange(edges[-1]) + np.repeat(self.ends[order] - edges[:-1], lengths)
            ends = edges[block.first[1:]]
            yield block.row, np.insert(self.ids[source], ends, end), ends + np.arange(1, len(ends) + 1)

    def _numbers(self, block: Words, pieces: np.ndarray, one: np.ndarray) -> np.ndarray:
        """The number of each piece, given by hash and by one place where it stands."""
        if len(self.hashes) > KNOWN_PIECES:
            self._forget()
        place = np.minimum(np.searchsorted(self.hashes, pieces), max(len(self.hashes) - 1, 0))
        new = np.flatnonzero(self.hashes[place] != pieces) if len(self.hashes) else np.arange(len(pieces))
        if len(new):
            data = block.data.tobytes()
            ids: list[list[int]] = []
            for some in np.array_split(one[new], len(new) // ENCODED_AT_ONCE + 1):
                places = zip(block.starts[some].tolist(), block.ends[some].tolist(), strict=True)
                words = [data[a:b].decode() for a, b in places]
                ids += [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            hashes = np.concatenate([self.hashes, pieces[new]])
            numbers = np.concatenate([self.numbers, len(self.numbers) + np.arange(len(new))])
            order = np.argsort(hashes)
            self.hashes, self.numbers = hashes[order], numbers[order]
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum()))])
        return self.numbers[np.searchsorted(self.hashes, pieces)]


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """The encoder of this process, kept from task to task with the words it knows."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
    return WordEncoder(tokenizer)


def write_tokens(
    documents: DataFrame, path: str, tokenizer: str, end: int,
    order: list[str | Column] | None = None, key: str = "doc_id", text: str = "text",
) -> None:
    """Write the ids of all ``documents`` as segment files under the new folder ``path``.

    ``tokenizer`` is the JSON of a tokenizer that drops white space; the id ``end``
    follows each document. Documents come in ascending ``order`` (the key unless
    given), then by a hash of the text. Null texts count as empty; a null key is
    read back as null.
    """
    order = [F.col(key)] if order is None else [F.col(c) if isinstance(c, str) else c for c in order]
    names = [f"_order{i}" for i in range(len(order))]
    placed = documents.select(
        F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        *(column.alias(name) for column, name in zip(order, names, strict=True)),
    )
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def coded_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = word_encoder(shared.value), TaskContext.get().partitionId(), 0
        keys, ids, ends, size = [], [], [], 0

        def flush() -> pa.RecordBatch:
            content = encode(
                np.concatenate(ids), np.concatenate(keys), np.concatenate(ends), part, number
            )
            return pa.record_batch({"content": pa.array([content], pa.binary())})

        for batch in batches:
            for row, coded, edge in encoder.encode(batch.column("text"), end):
                keys.append(batch.column("key")[row : row + len(edge)].to_numpy())
                ids.append(coded)
                ends.append(edge + size)
                size += len(coded)
                if size >= SEGMENT_TOKENS:
                    yield flush()
                    keys, ids, ends, size, number = [], [], [], 0, number + 1
        if keys:
            yield flush()

    # Spark draws a sample of these columns to the driver to find the ranges, so the
    # text itself is not among them. Its hash spreads documents that share a key.
    placed = placed.withColumn("_hash", F.xxhash64("text"))
    # The text writer puts out the bytes of its column as they are, with a line
    # end after each value, here a segment.
    (
        placed.repartitionByRange(*names, "_hash")
        .sortWithinPartitions(*names, "_hash", "text")
        .select("key", "text")
        .mapInArrow(coded_segments, "content binary")
        .select(F.col("content").cast("string").alias("value"))
        .write.option("maxRecordsPerFile", SEGMENTS_PER_FILE)
        .text(path)
    )


def read_documents(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document in the segment files under ``path``.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own with the
    end id, and ``ids_crc32`` is the checksum of its ids as little-endian
    unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in chain.from_iterable(segments(c.as_py()) for c in batch.column("content")):
                ids = memoryview(segment.tokens().astype("<u4").tobytes())
                begins = np.concatenate([[0], segment.ends[:-1]]).astype(np.int64)
                count = len(segment.keys)
                yield pa.record_batch({
                    "part": np.full(count, segment.part, np.int64),
                    "number": np.full(count, segment.number, np.int64),
                    "key": segment.keys,
                    "begin": begins,
                    "n_tokens": segment.ends - begins,
                    "ids_crc32": np.fromiter(
                        (zlib.crc32(ids[4 * a : 4 * b])
                         for a, b in zip(begins.tolist(), segment.ends.tolist(), strict=True)),
                        np.int64, count,
                    ),
                })

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    found = stored(
        files.select("content").mapInArrow(
            documents,
            "part long, number long, key long, begin long, n_tokens long, ids_crc32 long",
        ),
        "token_documents",
    )
    sizes = found.groupBy("part", "number").agg(F.sum("n_tokens").alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("part_size"))
    before = parts.select(
        "part", (F.sum("part_size").over(Window.orderBy("part")) - F.col("part_size")).alias("_before")
    )
    inside = Window.partitionBy("part").orderBy("number")
    starts = sizes.join(before, "part").select(
        "part", "number", (F.col("_before") + F.sum("size").over(inside) - F.col("size")).alias("_start")
    )
    return found.join(starts, ["part", "number"]).select(
        F.when(F.col("key") != NO_KEY, F.col("key")).alias(key),
        (F.col("_start") + F.col("begin")).alias("start"),
        "n_tokens",
        "ids_crc32",
    )
