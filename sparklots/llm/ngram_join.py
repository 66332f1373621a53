"""Join of documents whose sets of word shingles are nearly the same.

Documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Such sets share nearly all shingles, so they must share some of the
first ones in any common order. The order here takes rare shingles before
frequent ones. A rare shingle is indexed alone; frequent ones are indexed in
pairs, for which the prefix is longer. Shingles belong to a few classes and only
pairs within a class are indexed: one common shingle more than there are classes
makes such a pair, so their number does not grow with the square of the prefix.
Documents that meet in the index are then compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklots.llm.components import component_labels
from sparklots.llm.repeats import RepeatFilter, repeat_filters
from sparklots.llm.tables import stored
from sparklots.llm.words import SPACED, Words, mixed, run_hashes, slices, word_blocks

#: From so many occurrences on a shingle is frequent.
FREQUENT = 32
#: Larger sets index frequent shingles alone: their prefixes have too many pairs.
PAIRED_SIZE = 120
#: Frequent shingles are paired within so many classes, if a set has enough of them.
PAIR_CLASSES = 16
#: In the index, groups up to this size are compared pair by pair.
SMALL_GROUP = 16
#: Documents of a family that one task compares with as many others.
FAMILY_BLOCK = 1_000
#: Stands for a missing key while components are worked out.
NO_KEY = 2**63 - 1


def shingle_hashes(block: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash and document of every run of ``size`` words; shorter texts are one run."""
    left = block.left
    inside = np.flatnonzero(left >= size)
    short = block.first[:-1][(block.counts > 0) & (block.counts < size)]
    starts = np.sort(np.concatenate([inside, short]))
    return (
        run_hashes(block.hashes, starts, starts + np.minimum(left[starts], size)),
        block.document[starts],
    )


def _distinct(hashes: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort([hashes, document])
    hashes, document = hashes[order], document[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
    return hashes[new], document[new]


def _pairs(prefix: np.ndarray, classes: int) -> np.ndarray:
    """A hash of every two shingles of ``prefix`` that are in the same of ``classes`` classes."""
    one, other = np.triu_indices(len(prefix), 1)
    group = prefix % np.uint64(classes)
    same = group[one] == group[other]
    return mixed(prefix[one[same]] + np.uint64(3) * prefix[other[same]])


def signatures(live: np.ndarray, often: np.ndarray, size: int, percent: int) -> np.ndarray:
    """What a set is indexed by. ``live`` are its repeated shingles, ascending.

    A set of ``size`` may lack a number of shingles that its partner has not;
    those found nowhere else are lacking from the start. Were there no common
    signature, the prefix would lack more than that in one of two linked sets.
    """
    lacking = size - -(-size * percent // 100)
    wanted = lacking - (size - len(live)) + 1
    rare, frequent = live[~often], live[often]
    found = [rare[:wanted]]
    rest = wanted - len(found[0])
    if rest > 0:
        # Linked sets differ in size by a bounded ratio; near a limit both forms are given.
        # Sets without a common rare shingle share at least ``percent`` of their size in frequent ones.
        classed = -(-100 * (PAIR_CLASSES + 1) // percent)
        if size < classed:
            found.append(_pairs(frequent[: rest + 1], 1))
        if size * 100 >= classed * percent and size * percent < PAIRED_SIZE * 100:
            found.append(_pairs(frequent[: rest + PAIR_CLASSES], PAIR_CLASSES))
        # Small sets may have a single shingle in common, and so no pair.
        if size * 100 >= PAIRED_SIZE * percent or size * percent <= 100:
            found.append(frequent[:rest])
    return np.unique(np.concatenate(found))


def linked(overlap, size, other, percent: int):
    """Whether sets of two sizes with this overlap reach the similarity; for arrays or columns."""
    return 100 * overlap >= percent * (size + other - overlap)


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The number of common members of each set on the left with each on the right."""
    tokens, number = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    order = np.argsort(number, kind="stable")
    number, owner = number[order], owner[order]
    total = np.zeros((len(left), len(right)), np.float32)
    width = 4096
    for start in range(0, len(tokens), width):
        a, b = np.searchsorted(number, [start, start + width])
        table = np.zeros((len(left) + len(right), width), np.float32)
        table[owner[a:b], number[a:b] - start] = 1
        total += table[: len(left)] @ table[len(left) :].T
    return total.astype(np.int64)


def similar_documents(
    documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: ``key``, n_shingles, component_id.

    Documents are taken as sets of runs of ``words`` words, separated by ASCII
    white space and with A-Z in lower case; a shorter text is one run. Two link
    when their sets' Jaccard similarity is at least ``percent`` in a hundred.
    component_id is the smallest key reachable by links. Texts that are null or
    have no words have no shingles and link with nothing. Rows with the same key
    count as one document; a null key comes after all others.

    Sets that are equal are one node. A few nodes that share a signature are compared
    with each other. Many form a family around the member with the fewest shingles
    of its own, and each is compared with that one; only members that do not link
    with it are compared with the rest of the family, in blocks, within tasks.
    """
    texts = documents.select(
        F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("id"), F.col(text).alias("text")
    )

    def all_hashes(column: pa.Array) -> Iterator[np.ndarray]:
        for block in word_blocks(column, SPACED, fold_case=True):
            yield shingle_hashes(block, words)[0]

    filters = repeat_filters(texts.select("text"), all_hashes, (2, FREQUENT))
    shared = documents.sparkSession.sparkContext.broadcast(filters)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = shared.value[0]
        for batch in chain.from_iterable(map(slices, batches)):
            for block in word_blocks(batch.column("text"), SPACED, fold_case=True):
                yield _sets(block, batch.column("id"), repeated, words, percent)

    found = stored(
        texts.mapInArrow(sets, "id long, n_shingles long, node long, live binary"), "shingle_sets"
    )
    nodes = stored(
        found.where("node is not null").groupBy("node").agg(
            F.first("n_shingles").alias("size"), F.min("id").alias("id"), F.first("live").alias("live")
        ),
        "shingle_nodes",
    )
    links = _links(nodes, shared, percent)
    ids = nodes.select("node", F.col("id").alias("first_id"))
    pairs = links.join(ids.toDF("a", "a_id"), "a").join(ids.toDF("b", "b_id"), "b")
    copies = found.join(ids, "node").where("id != first_id").select("id", "first_id")
    labels = component_labels(pairs.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")).union(copies))
    shared.destroy()  # what follows reads stored tables
    return (
        found.select("id", "n_shingles")
        .join(labels, F.col("id") == F.col("node"), "left")
        .select(
            F.when(F.col("id") != NO_KEY, F.col("id")).alias(key),
            "n_shingles",
            F.expr(f"nullif(coalesce(component, id), {NO_KEY})").alias("component_id"),
        )
    )


def _sets(block: Words, ids: pa.Array, repeated: RepeatFilter, words: int, percent: int) -> pa.RecordBatch:
    """A row for each document; node and live only where a link is possible."""
    count = len(block.counts)
    hashes, document = _distinct(*shingle_hashes(block, words))
    sizes = np.bincount(document, minlength=count)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes), dtype=np.uint64)])
    edges = np.concatenate([[0], np.cumsum(sizes)])
    names = mixed(sums[edges[1:]] - sums[edges[:-1]] + sizes.astype(np.uint64)).view(np.int64)
    live = repeated.test(hashes)
    lives = np.bincount(document[live], minlength=count)
    possible = (lives > 0) & (100 * lives >= percent * sizes)
    kept, ends = hashes[live], np.concatenate([[0], np.cumsum(lives)])
    return pa.record_batch({
        "id": ids[block.row : block.row + count],
        "n_shingles": pa.array(sizes, pa.int64()),
        "node": pa.array(names, pa.int64(), mask=~possible),
        "live": pa.array(
            [kept[ends[i] : ends[i + 1]].tobytes() if possible[i] else None for i in range(count)],
            pa.binary(),
        ),
    })


def _links(nodes: DataFrame, shared, percent: int) -> DataFrame:
    """Links (a, b) between nodes; enough of them to connect every component."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value[1]
        for batch in batches:
            for node, size, live in zip(*(batch.column(c) for c in ("node", "size", "live")), strict=True):
                node, size, live = node.as_py(), size.as_py(), np.frombuffer(live.as_py(), np.uint64)
                keys = signatures(live, frequent.test(live), size, percent)
                yield pa.record_batch({
                    "signature": keys.view(np.int64),
                    "node": np.full(len(keys), node, np.int64),
                    "size": np.full(len(keys), size, np.int64),
                    "repeated": np.full(len(keys), len(live), np.int64),
                })

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names}
            overlap = np.array([
                len(np.intersect1d(np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64), True))
                for a, b in zip(columns["live"], columns["hub_live"], strict=True)
            ], np.int64)
            sizes = [columns[c].to_numpy() for c in ("size", "hub_size")]
            yield pa.record_batch({
                "hub": columns["hub"], "node": columns["node"], "links": linked(overlap, *sizes, percent)
            })

    indexed = stored(
        nodes.select("node", "size", "live").mapInArrow(
            index, "signature long, node long, size long, repeated long"
        ),
        "signatures",
    )
    groups = (
        indexed.groupBy("signature")
        .agg(
            F.min(F.struct((F.col("size") - F.col("repeated")).alias("single"), "node", "size", "repeated"))
            .alias("hub"),
            F.count("*").alias("members"),
        )
        .where("members > 1")
    )
    found = indexed.join(groups, "signature")
    # The sizes alone rule out most partners, before any set is fetched.
    possible = linked(F.least("repeated", "hub.repeated"), F.col("size"), F.col("hub.size"), percent)
    small = found.where(F.col("members") <= SMALL_GROUP).select("signature", "node", "size", "repeated")
    partners = small.select("signature", F.struct("node", "size", "repeated").alias("hub"))
    members = stored(
        found.where(F.col("members") > SMALL_GROUP)
        .where("node != hub.node")
        .select(F.col("hub.node").alias("hub"), "node", "size", possible.alias("possible"), F.lit(True).alias("family"))
        .union(
            small.join(partners, "signature")
            .where("node < hub.node")
            .where(possible)
            .select("hub.node", "node", "size", F.lit(True), F.lit(False))
        )
        .distinct(),
        "families",
    )
    sets = nodes.select("node", "size", "live")
    near = stored(
        members.where("possible").select("hub", "node").distinct()
        .join(sets, "node")
        .join(sets.toDF("hub", "hub_size", "hub_live"), "hub")
        .mapInArrow(compare, "hub long, node long, links boolean")
        .where("links"),
        "hub_links",
    )
    families = members.where("family").select("hub", "node", "size").join(near, ["hub", "node"], "left").withColumn(
        "links", F.coalesce("links", F.lit(False))
    )
    pairs = near.select(F.col("hub").alias("a"), F.col("node").alias("b"))
    return pairs.union(_outer_links(families, sets.drop("size"), percent))


def _outer_links(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of family members that do not link with their hub.

    Members without another one of about their size are left out. Families are cut
    into blocks, and a task compares one block of the members in question with
    one block of the family. Of the links it finds it returns a forest.
    """
    # A little wider than the ratio allows, so that rounding never parts two partners further.
    band = F.floor(F.log(F.col("size")) / (1.001 * math.log(100 / percent)))
    rows = families.withColumn("band", band)
    bands = rows.groupBy("hub", "band").agg(
        F.count("*").alias("members"), F.sum(F.when(F.col("links"), 0).otherwise(1)).alias("outer")
    )
    near = (
        bands.withColumn("band", F.explode(F.array(*(F.col("band") + d for d in (-1, 0, 1)))))
        .groupBy("hub", "band")
        .agg(F.sum("members").alias("members"), F.sum("outer").alias("outer"))
        .where("members > 1 and outer > 0")
        .select("hub", "band")
    )
    rows = rows.join(near, ["hub", "band"]).select("hub", "node", "size", "links")
    blocks = rows.groupBy("hub").agg(
        F.expr(f"(count(*) - 1) div {FAMILY_BLOCK} + 1").alias("blocks"),
        F.expr(f"(count_if(not links) - 1) div {FAMILY_BLOCK} + 1").alias("outer_blocks"),
    )
    own = rows.join(blocks, "hub").withColumns({
        "own_i": F.expr("if(links, -1, pmod(xxhash64(node), outer_blocks))"),
        "own_j": F.expr("pmod(xxhash64(node), blocks)"),
    })
    tasks = F.array_union(
        F.expr("transform(sequence(0L, outer_blocks - 1), i -> struct(i as i, own_j as j))"),
        F.expr(
            "if(links, array(), transform(sequence(0L, blocks - 1), j -> struct(own_i as i, j as j)))"
        ),
    )
    compared = own.withColumn("task", F.explode(tasks)).select(
        "hub", "node", "size", "task.i", "task.j",
        (F.col("own_i") == F.col("task.i")).alias("outer"), (F.col("own_j") == F.col("task.j")).alias("inner"),
    )

    def block_links(table: pa.Table) -> pa.Table:
        node, size = table.column("node").to_numpy(), table.column("size").to_numpy()
        live = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("live")]
        a, b = (np.flatnonzero(table.column(side).to_numpy()) for side in ("outer", "inner"))
        if not len(a) or not len(b):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        near = linked(_overlaps([live[i] for i in a], [live[i] for i in b]), size[a][:, None], size[b][None, :], percent)
        near &= node[a][:, None] != node[b][None, :]
        # Only links between members that are not connected yet.
        group = np.arange(len(node))
        pairs = []
        for x, y in zip(*np.nonzero(near), strict=True):
            roots = []
            for at in (a[x], b[y]):
                while group[at] != at:
                    group[at] = group[group[at]]
                    at = group[at]
                roots.append(at)
            if roots[0] != roots[1]:
                group[max(roots)] = min(roots)
                pairs.append((node[a[x]], node[b[y]]))
        found = np.array(pairs, np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return (
        compared.join(sets, "node").groupBy("hub", "i", "j").applyInArrow(block_links, "a long, b long")
    )
