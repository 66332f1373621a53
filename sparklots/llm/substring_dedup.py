"""Removal of long passages that an earlier document already has.

A passage is repeated where a window of consecutive words also starts in a
document with a smaller key. Every window has an anchor, the least hash among
the short runs of words in it; equal windows have equal anchors. Anchors are few,
and only windows whose anchor occurs again are compared across documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklots.llm.repeats import repeat_filters
from sparklots.llm.words import SPACED, Words, gram_hashes, word_blocks

ANCHOR_WORDS = 8
BUCKET_BYTES = 8_000_000
#: Stands for a missing key: it comes after all others.
NO_KEY = 2**63 - 1
_SPREAD = 1_000_003


def window_anchors(block: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every window that lies in one document, and its anchor."""
    width = min(ANCHOR_WORDS, window)
    least = gram_hashes(block.hashes, width)
    span, reach = window - width + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        reach += step
    starts = np.flatnonzero(block.left[: len(least)] >= window)
    return starts, least[starts]


def _owners(keys: np.ndarray, order: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each place in ``order`` (by hash, then key) the smallest key with its hash."""
    new = np.ones(len(order), bool)
    new[1:] = hashes[order][1:] != hashes[order][:-1]
    first = np.flatnonzero(new)
    return np.repeat(keys[order][first], np.diff(np.append(first, len(order))))


def remove_repeated_passages(
    documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50
) -> DataFrame:
    """One row per document: ``key``, n_words, n_removed and the text that is kept.

    Words are separated by ASCII white space and compared as they are. A word is
    removed if it lies in a window of ``window`` words that also starts in a
    document with a smaller key; kept words are joined by single spaces. Windows
    are judged on the texts as given, so it does not matter what is removed
    elsewhere. Null texts have no words. A key names one text: rows that repeat
    both are treated alike, and null keys come last and do not affect each other.

    A task sends each different window once, for its smallest key; for the
    others the answer is known there and then. A passage that a third of all
    documents share thus costs one entry for each batch of documents.
    """
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(1, math.ceil(size / BUCKET_BYTES))
    ranges = min(1 << 14, 4 * buckets)
    texts = documents.select(
        F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("id"), F.col(text).alias("text")
    )

    def anchors(column: pa.Array) -> Iterator[np.ndarray]:
        for block in word_blocks(column, SPACED):
            starts, least = window_anchors(block, window)
            new = np.ones(len(starts), bool)
            new[1:] = (least[1:] != least[:-1]) | (np.diff(starts) != 1)
            yield least[new]

    shared = documents.sparkSession.sparkContext.broadcast(
        repeat_filters(texts.select("text"), anchors, (2,))
    )

    def packed(name: str, owner: np.ndarray, count: int, **columns: np.ndarray) -> pa.RecordBatch:
        """One row for each owner, with the values that belong to it as bytes."""
        order = np.argsort(owner, kind="stable")
        edges = np.searchsorted(owner[order], np.arange(count + 1))
        filled = np.flatnonzero(np.diff(edges))
        parts = {
            column: pa.array([values[order[edges[i] : edges[i + 1]]].tobytes() for i in filled], pa.binary())
            for column, values in columns.items()
        }
        return pa.record_batch({name: pa.array(filled, pa.int32()), **parts})

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            hashes, keys, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
            for block in word_blocks(batch.column("text"), SPACED):
                starts, least = window_anchors(block, window)
                starts = starts[shared.value[0].test(least)]
                document = block.document[starts]
                hashes.append(gram_hashes(block.hashes, window)[starts])
                keys.append(ids[block.row + document])
                places.append((starts - block.first[document]).astype(np.int32))
            hashes, keys, places = map(np.concatenate, (hashes, keys, places))
            order = np.lexsort([keys, hashes])
            known = keys[order] > _owners(keys, order, hashes)
            sent, settled = order[~known], order[known]
            yield packed(
                "range", (hashes[sent] % np.uint64(ranges)).astype(np.int64), ranges,
                hashes=hashes[sent], keys=keys[sent], places=places[sent],
            )
            yield packed(
                "range", keys[settled] % _SPREAD % ranges, ranges,
                hashes=np.zeros((len(settled), 0)), keys=keys[settled], places=places[settled],
            )

    def joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
        return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_py(), kind) for x in table.column(column))])

    def repeated(table: pa.Table) -> pa.Table:
        is_settled = pa.compute.equal(pa.compute.binary_length(table.column("hashes")), 0)
        settled, sent = table.filter(is_settled), table.filter(pa.compute.invert(is_settled))
        hashes, keys = joined(sent, "hashes", np.uint64), joined(sent, "keys", np.int64)
        order = np.lexsort([keys, hashes])
        order = order[keys[order] > _owners(keys, order, hashes)]
        keys = np.concatenate([keys[order], joined(settled, "keys", np.int64)])
        places = np.concatenate([joined(sent, "places", np.int32)[order], joined(settled, "places", np.int32)])
        return pa.Table.from_batches([
            packed("bucket", keys % _SPREAD % buckets, buckets, keys=keys, places=places)
        ])

    def without(texts: pa.Table, removals: pa.Table) -> pa.Table:
        keys, places = joined(removals, "keys", np.int64), joined(removals, "places", np.int32)
        order = np.argsort(keys, kind="stable")
        keys, places = keys[order], places[order]
        ids = texts.column("id").to_numpy()
        rows = []
        for id_, value, a, b in zip(
            ids.tolist(), texts.column("text"), np.searchsorted(keys, ids), np.searchsorted(keys, ids, "right"),
            strict=True,
        ):
            words = (value.as_py() or "").encode().split()
            edges = np.zeros(len(words) + window + 1, np.int32)
            np.add.at(edges, places[a:b], 1)
            np.add.at(edges, places[a:b] + window, -1)
            kept = np.cumsum(edges[: len(words)]) == 0
            left = words if a == b else list(compress(words, kept.tolist()))
            rows.append((id_, len(words), len(words) - len(left), b" ".join(left).decode()))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        return pa.table({
            name: pa.array(column, kind)
            for name, column, kind in zip(("id", "n_words", "n_removed", "text"), columns, kinds, strict=True)
        })

    removals = (
        texts.mapInArrow(windows, "range int, hashes binary, keys binary, places binary")
        .groupBy("range")
        .applyInArrow(repeated, "bucket int, keys binary, places binary")
    )
    cleaned = (
        texts.withColumn("bucket", F.expr(f"cast(pmod(pmod(id, {_SPREAD}L), {buckets}L) as int)"))
        .groupBy("bucket")
        .cogroup(removals.groupBy("bucket"))
        .applyInArrow(without, "id long, n_words long, n_removed long, text string")
    )
    return cleaned.select(
        F.when(F.col("id") != NO_KEY, F.col("id")).alias(key), "n_words", "n_removed", F.col("text").alias("kept_text")
    )
