"""Removal of training documents that contain passages of a benchmark.

The training text is taken in shards of a few megabytes. In each, a suffix
array orders the word suffixes that could begin a match, and every suffix of
the benchmark's items is looked up in it by binary search. The benchmark goes to
all tasks; the training text is read once and never shuffled. A large benchmark
goes there as files of a few megabytes of text, and a task holds one at a time.
"""

from __future__ import annotations

import pickle
import tempfile
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklots.llm.words import ALPHANUMERIC, gram_hashes, word_blocks

WINDOW_WORDS = 13
#: A document is contaminated when at least one word in so many was hit.
ONE_HIT_IN = 20
#: Benchmark text that is held at once; its suffixes take some twenty times as much memory.
PART_BYTES = 8_000_000
SHARD_BYTES = 2_000_000
#: Matches of a place in a text with places in items that are held at once, about.
HELD_MATCHES = 1_000_000
_TABLE = 1 << 22


@dataclass
class Suffixes:
    """The different item suffixes of one length, and where each occurs.

    Suffix s has the words words[s] and begins at the spots spot[first[s]:first[s + 1]]
    of the items ``item``. Spots number the words of all items, with a gap between items.
    """

    words: np.ndarray
    first: np.ndarray
    item: np.ndarray
    spot: np.ndarray
    lead: int
    leads: np.ndarray


def item_suffixes(texts: list[str], window: int = WINDOW_WORDS) -> list[Suffixes]:
    """Every suffix of ``texts`` cut to ``window`` words; shorter items count whole."""
    found = defaultdict(list)
    number = spot = 0
    for block in word_blocks(pa.array(texts, pa.string()), ALPHANUMERIC, fold_case=True):
        for first, stop in zip(block.first[:-1], block.first[1:], strict=True):
            length = min(window, stop - first)
            if length:
                runs = np.lib.stride_tricks.sliding_window_view(block.hashes[first:stop], length)
                found[int(length)].append((runs, number, spot))
            number += 1
            spot += stop - first + 1
    suffixes = []
    for length, parts in sorted(found.items()):
        words = np.concatenate([runs for runs, _, _ in parts])
        item = np.concatenate([np.full(len(runs), number) for runs, number, _ in parts])
        spots = np.concatenate([np.arange(len(runs)) + spot for runs, _, spot in parts])
        whole = gram_hashes(words.ravel(), length)[::length]
        order = np.argsort(whole, kind="stable")
        first = np.flatnonzero(np.diff(whole[order], prepend=~whole[order[:1]]))
        words = words[order[first]]
        lead = min(3, length)
        leads = np.zeros(_TABLE, bool)
        leads[gram_hashes(words[:, :lead].ravel(), lead)[::lead] % np.uint64(_TABLE)] = True
        suffixes.append(
            Suffixes(words, np.append(first, len(order)), item[order], spots[order], lead, leads)
        )
    return suffixes


def suffix_matches(words: np.ndarray, left: np.ndarray, tests: Suffixes) -> tuple[np.ndarray, ...]:
    """The places in ``words`` where a test suffix occurs, ascending, and which one does.

    ``left`` says how many words each word's document still has. Only training
    suffixes whose first words begin some test suffix enter the suffix array.
    """
    length = tests.words.shape[1]
    begins = tests.leads[gram_hashes(words, tests.lead) % np.uint64(_TABLE)]
    places = np.flatnonzero(begins)
    places = places[left[places] >= length]
    order = np.lexsort([words[places + k] for k in reversed(range(length))])
    array = places[order]
    test = np.arange(len(tests.words))
    low, high = np.zeros(len(test), np.int64), np.full(len(test), len(array))
    for k in range(length):
        column = words[array + k]
        wanted = tests.words[test, k]
        low, high = _bound(column, low, high, wanted, False), _bound(column, low, high, wanted, True)
        found = low < high
        test, low, high = test[found], low[found], high[found]
    counts = high - low
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    place, test = array[np.repeat(low, counts) + inside], np.repeat(test, counts)
    order = np.argsort(place)
    return place[order], test[order]


def _bound(column, low, high, wanted, after: bool) -> np.ndarray:
    """Binary search of each wanted value in its own range of the sorted column."""
    low, high = low.copy(), high.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        value, want = column[middle], wanted[open_]
        right = value <= want if after else value < want
        low[open_] = np.where(right, middle + 1, low[open_])
        high[open_] = np.where(right, high[open_], middle)
    return low


def _item_matches(place: np.ndarray, test: np.ndarray, tests: Suffixes) -> Iterator[tuple[np.ndarray, ...]]:
    """Each place with each item and spot where its suffix occurs, a bounded number at a time."""
    counts = np.diff(tests.first)[test]
    ends = np.cumsum(counts)
    begin = 0
    while begin < len(place):
        done = ends[begin] - counts[begin]
        stop = max(begin + 1, int(np.searchsorted(ends, done + HELD_MATCHES, "right")))
        n = counts[begin:stop]
        which = np.arange(n.sum()) + np.repeat(tests.first[test[begin:stop]] - np.cumsum(n) + n, n)
        yield np.repeat(place[begin:stop], n), tests.item[which], tests.spot[which]
        begin = stop


class _Runs:
    """Joins matches at consecutive words of the text and of an item to longer ones."""

    def __init__(self) -> None:
        self.last = -1
        self.spots = self.starts = np.zeros(0, np.int64)

    def add(self, place: np.ndarray, spot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last place of each run; runs that reach the end may go on in the next call."""
        order = np.lexsort([place, place - spot])
        place, spot = place[order], spot[order]
        breaks = np.ones(len(place), bool)
        breaks[1:] = (np.diff(place) != 1) | (np.diff(spot) != 1)
        begin = np.flatnonzero(breaks)
        end = np.append(begin[1:], len(place)) - 1
        start = place[begin]
        if len(self.spots):
            before = np.minimum(np.searchsorted(self.spots, spot[begin] - 1), len(self.spots) - 1)
            goes_on = (start == self.last + 1) & (self.spots[before] == spot[begin] - 1)
            start = np.where(goes_on, self.starts[before], start)
        self.last = place.max()
        open_ = np.flatnonzero(place[end] == self.last)
        open_ = open_[np.argsort(spot[end[open_]])]
        self.spots, self.starts = spot[end[open_]], start[open_]
        return start, place[end]


def _item_parts(items: DataFrame, size: int) -> Iterator[tuple[list[Suffixes], list[list[str]]]]:
    """Suffixes and ids of the items (id, text), which have ``size`` bytes, a part at a time."""
    ids, held = defaultdict(set), 0
    for item, text in items.repartition(-(-size // PART_BYTES) or 1).toLocalIterator():
        if ids and held + len(text) > PART_BYTES:
            yield item_suffixes(list(ids)), [sorted(names) for names in ids.values()]
            ids, held = defaultdict(set), 0
        ids[text].add(item)
        held += len(text)
    yield item_suffixes(list(ids)), [sorted(names) for names in ids.values()]


def _sent_as_file(context: SparkContext, part: tuple) -> str:
    """Send ``part`` to all executors as a file; returns its name there."""
    with tempfile.NamedTemporaryFile(prefix="benchmark-", delete=False) as file:
        pickle.dump(part, file, pickle.HIGHEST_PROTOCOL)
    context.addFile(file.name)
    return Path(file.name).name


def benchmark_overlap(text: Column, benchmark: DataFrame, item: str, item_text: str) -> Column:
    """What ``text`` shares with the items of ``benchmark``, as a struct.

    n_words and n_hit count the text's words and those inside an occurrence of
    some window; items lists the ids, as strings, of the items with such windows;
    longest_words and longest_at give the longest verbatim match and the number of
    its first word. Words are runs of digits, letters and characters beyond
    ASCII, with A-Z in lower case. Null texts have no words; items without words,
    or without an id, match nothing; items repeated under one id count once.
    """
    known = benchmark.where(F.col(item).isNotNull() & F.col(item_text).isNotNull())
    size = known.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    parts = _item_parts(known.select(F.col(item).cast("string"), item_text), size)
    context = benchmark.sparkSession.sparkContext
    if size <= PART_BYTES:
        shared, files = context.broadcast(next(parts)), []
    else:
        shared, files = None, [_sent_as_file(context, part) for part in parts]

    def sent() -> Iterator[tuple[list[Suffixes], list[list[str]]]]:
        if shared:
            yield shared.value
        for name in files:
            yield pickle.loads(Path(SparkFiles.get(name)).read_bytes())

    @F.arrow_udf(
        "n_words bigint, n_hit bigint, items array<string>, longest_words bigint, longest_at bigint"
    )
    def overlap(texts: pa.Array) -> pa.Array:
        rows = []
        for block in word_blocks(texts, ALPHANUMERIC, fold_case=True, block_bytes=SHARD_BYTES):
            rows += _block_overlap(block, sent())
        return pa.array(
            rows,
            pa.struct([
                ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                ("longest_words", pa.int64()), ("longest_at", pa.int64()),
            ]),
        )

    return overlap(text)


def _block_overlap(block, parts: Iterable[tuple[list[Suffixes], list[list[str]]]]) -> list[dict]:
    edges = np.zeros(len(block.hashes) + 1, np.int64)
    left, document = block.left, block.document
    items = defaultdict(set)
    longest = defaultdict(lambda: (0, 0))
    for suffixes, names in ((suffixes, names) for tests, names in parts for suffixes in tests):
        length = suffixes.words.shape[1]
        place, test = suffix_matches(block.hashes, left, suffixes)
        np.add.at(edges, place, 1)
        np.add.at(edges, place + length, -1)
        runs = _Runs()
        for at, item, spot in _item_matches(place, test, suffixes):
            pairs = np.unique(document[at] * (suffixes.item.max() + 1) + item)
            for d, i in zip(*(x.tolist() for x in np.divmod(pairs, suffixes.item.max() + 1)), strict=True):
                items[d].update(names[i])
            starts, ends = runs.add(at, spot)
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
                d = document[start]
                longest[d] = max(longest[d], (end - start + length, int(block.first[d]) - start))
    hit = np.concatenate([[0], np.cumsum(np.cumsum(edges)[:-1] > 0)])
    hits = hit[block.first[1:]] - hit[block.first[:-1]]
    return [
        {
            "n_words": int(n), "n_hit": int(h), "items": sorted(items[d]) if h else [],
            "longest_words": longest[d][0] if h else 0, "longest_at": -longest[d][1] if h else None,
        }
        for d, (n, h) in enumerate(zip(block.counts, hits, strict=True))
    ]


def is_contaminated(overlap: Column) -> Column:
    """Whether at least one word in ``ONE_HIT_IN`` was hit."""
    return (overlap["n_hit"] > 0) & (overlap["n_hit"] * ONE_HIT_IN >= overlap["n_words"])


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame,
    text: str = "text", item: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """``documents`` without those that share too much with the benchmark, columns unchanged."""
    overlap = benchmark_overlap(F.col(text), benchmark, item, item_text)
    marked = documents.withColumn("_overlap", overlap)
    return marked.where(~is_contaminated(F.col("_overlap"))).drop("_overlap")
