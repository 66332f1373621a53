"""Short codes for vectors: each part of a vector becomes the number of a codebook entry.

Vectors are cut into equal parts, and every part position has a codebook of its
own, fitted by Lloyd's method. While it is fitted, parts live with the owner of
their entry: rows are partitioned by position, entry and a salt, an entry is
updated from the members that are resident, and only parts whose entry changes
move to another owner. The salt gives an entry that holds much of the data many
owners. Encoding is one pass over the table with the finished codebooks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklots.llm.tables import stored
from sparklots.llm.vectors import as_matrix, is_finite, whole_numbers
from sparklots.session import shared_dir

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: After so many rounds the members are written to the shared folder, to cut their lineage.
ROUNDS_PER_CHECKPOINT = 3
#: Members are handed on in blocks of about this many parts.
BLOCK = 1 << 18


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, the first of equals, and its squared distance."""
    parts = parts.astype(np.int64)
    distances = (codebook**2).sum(1) - 2 * (parts @ codebook.T)
    nearest = distances.argmin(1)
    return nearest, distances[np.arange(len(parts)), nearest] + (parts**2).sum(1)


def _resident_at(place: int) -> int:
    """The partition of a block: it is keyed by its owners' place."""
    return place


class _Owners:
    """Who owns the members of an entry, and where they live.

    A member is a row of whole numbers: its salt, its position, its entry, and
    its components. Every entry has ``salts`` owners, dealt over all places.
    """

    def __init__(self, places: int, entries: int):
        self.places, self.entries, self.salts = places, entries, places // 8 + 1

    def place(self, members: np.ndarray) -> np.ndarray:
        entry = members[:, 1].astype(np.int64) * self.entries + members[:, 2]
        return (entry * self.salts + members[:, 0]) % self.places

    def blocks(self, members: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The members by the place where they live; none without members."""
        if not len(members):
            return
        place = self.place(members)
        order = np.argsort(place, kind="stable")
        places, first = np.unique(place[order], return_index=True)
        for where, rows in zip(places, np.split(order, first[1:]), strict=True):
            yield int(where), members[rows]


def _assign(members: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """The members with the entry that is nearest now."""
    members = members.copy()
    for position, codebook in enumerate(codebooks):
        rows = np.flatnonzero(members[:, 1] == position)
        members[rows, 2] = nearest_entries(members[rows, 3:], codebook)[0]
    return members


def _joined(blocks: Iterable[tuple[int, np.ndarray]]) -> Iterator[tuple[int, np.ndarray]]:
    """Small blocks of a partition put together, up to about ``BLOCK`` members."""
    held, size = [], 0
    for place, members in blocks:
        held.append(members)
        size += len(members)
        if size >= BLOCK:
            yield place, np.concatenate(held)
            held, size = [], 0
    if held:
        yield place, np.concatenate(held)


def _members(vectors: DataFrame, key: str, codebooks: np.ndarray, owners: _Owners) -> RDD:
    """All parts of all vectors as blocks of members, each with its first owner."""
    positions, _, width = codebooks.shape
    salted = vectors.select(
        F.pmod(F.xxhash64(key), F.lit(owners.salts)).cast("int").alias("salt"), "_values"
    )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = as_matrix(batch.column("_values"), np.int32).reshape(-1, width)
            members = np.empty((len(parts), 3 + width), np.int32)
            members[:, 0] = np.repeat(batch.column("salt").to_numpy(), positions)
            members[:, 1] = np.tile(np.arange(positions), batch.num_rows)
            members[:, 3:] = parts
            blocks = list(owners.blocks(_assign(members, codebooks)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([b[0] for b in blocks], pa.int32()), pa.array([b[1].tobytes() for b in blocks], pa.binary())],
                ["place", "members"],
            )

    dealt = salted.mapInArrow(deal, "place int, members binary").rdd
    return dealt.map(lambda row: (row[0], np.frombuffer(row[1], np.int32).reshape(-1, 3 + width)))


def fit_codebooks(vectors: DataFrame, key: str, codebooks: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks after ``rounds`` of Lloyd's method, from ``codebooks`` (position, entry, component).

    ``vectors`` has the key and ``_values``, whole numbers. An entry becomes the
    mean of its members, rounded down; entries without members stay. All that
    reaches the driver is one sum for each entry.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    positions, entries, width = codebooks.shape
    places = int(spark.conf.get("spark.sql.shuffle.partitions"))
    owners = _Owners(places, entries)

    def sums(blocks: Iterable[tuple[int, np.ndarray]]) -> Iterator[np.ndarray]:
        totals = np.zeros((positions * entries, width + 1), np.int64)
        for _, members in blocks:
            owner = members[:, 1] * entries + members[:, 2]
            order = np.argsort(owner, kind="stable")
            found, first = np.unique(owner[order], return_index=True)
            totals[found, :width] += np.add.reduceat(members[order, 3:], first, axis=0, dtype=np.int64)
            totals[found, width] += np.diff(np.append(first, len(order)))
        yield totals

    def staying(codebooks: np.ndarray):
        def stay(blocks):
            for place, members in _joined(blocks):
                members = _assign(members, codebooks)
                members = members[owners.place(members) == place]
                if len(members):
                    yield place, members
        return stay

    def leaving(codebooks: np.ndarray):
        def leave(blocks):
            for place, members in _joined(blocks):
                members = _assign(members, codebooks)
                yield from owners.blocks(members[owners.place(members) != place])
        return leave

    resident = _members(vectors, key, codebooks, owners).partitionBy(places, _resident_at)
    for finished in range(1, rounds + 1):
        resident.persist(StorageLevel.MEMORY_AND_DISK)
        if finished % ROUNDS_PER_CHECKPOINT == 0:
            resident.checkpoint()
        totals = resident.mapPartitions(sums).treeReduce(np.add).reshape(positions, entries, width + 1)
        counts = totals[:, :, width:]
        codebooks = np.where(counts > 0, totals[:, :, :width] // np.maximum(counts, 1), codebooks)
        if finished > 1:
            previous.unpersist()
        if finished < rounds:
            previous = resident
            movers = previous.mapPartitions(leaving(codebooks)).partitionBy(places, _resident_at)
            resident = previous.mapPartitions(staying(codebooks), preservesPartitioning=True).union(movers)
    resident.unpersist()
    return codebooks


def encoded(values: Column, codebooks: np.ndarray) -> Column:
    """``code``, two hex digits for each part's entry, and ``error``, the squared distance to them."""
    positions, _, width = codebooks.shape

    @F.arrow_udf("code string, error bigint")
    def encode(vectors: pa.Array) -> pa.Array:
        parts = as_matrix(vectors).reshape(len(vectors), positions, width)
        codes, errors = np.empty((len(vectors), positions), np.uint8), np.zeros(len(vectors), np.int64)
        for position, codebook in enumerate(codebooks):
            codes[:, position], distances = nearest_entries(parts[:, position], codebook)
            errors += distances
        digits = codes.tobytes().hex()
        step = 2 * positions
        codes = pa.array([digits[i : i + step] for i in range(0, len(digits), step)], pa.string())
        return pa.StructArray.from_arrays([codes, pa.array(errors)], ["code", "error"])

    return encode(values)


def compress_vectors(
    table: DataFrame, key: str = "vec_id", vector: str = "embedding", group: str = "label",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
) -> DataFrame:
    """The code of every vector, how far off it is, and the sum of that over its group.

    Left out are null vectors, vectors with null or non-finite components, and those
    not as long as the one with the smallest key whose length ``parts`` divides.
    Codebooks start as the parts of the ``entries`` (at most 256) vectors with the
    smallest keys, or of fewer if there are no more; equal keys are ordered by
    vector. A null group is a group. Columns: the key, code, error, group_error,
    codebooks_sha256.
    """
    names = table.columns
    rows = table.where(is_finite(F.col(vector)) & (F.size(vector) > 0) & (F.size(vector) % parts == 0)).select(
        F.col(key), F.col(group).alias("_group") if group in names else F.lit(None).alias("_group"),
        whole_numbers(F.col(vector), scale).alias("_values"),
    )
    first = rows.orderBy(F.col(key).asc_nulls_last(), "_values").select("_values").first()
    if first is None:
        return rows.select(
            key, F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
            F.lit(0).cast("long").alias("group_error"), F.lit("").alias("codebooks_sha256"),
        )
    rows = rows.where(F.size("_values") == len(first[0]))
    seeds = rows.orderBy(F.col(key).asc_nulls_last(), "_values").limit(entries).select("_values").collect()
    start = np.array([row[0] for row in seeds], np.int64).reshape(len(seeds), parts, -1).swapaxes(0, 1)
    codebooks = fit_codebooks(rows, key, start, rounds)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()

    codes = stored(
        rows.withColumn("_coded", encoded(F.col("_values"), codebooks)).select(key, "_group", "_coded.*"),
        "vector_codes",
    )
    # The sums are stored before the join, so that Spark can split a group that holds much of the table.
    sums = stored(
        codes.groupBy("_group").agg(F.try_sum("error").alias("group_error")).withColumnRenamed("_group", "_sum_of"),
        "vector_code_groups",
    )
    return codes.join(sums, F.col("_group").eqNullSafe(F.col("_sum_of"))).select(
        key, "code", "error", "group_error", F.lit(digest).alias("codebooks_sha256")
    )
