"""Interleaving of sources so that every stretch of the mix has the target weights.

Each source's documents are laid end to end, as often as its weight asks for and
without a gap between passes, and cut into blocks of equal size.
Proportionate-fair (Pfair) scheduling gives the j-th block of a source with
weight w a release time floor(j / w) and a deadline ceil((j + 1) / w), and one
slot after the other goes to the released block with the earliest deadline. All
deadlines can be met, so at any point each source is less than one block away
from its share.

Weights are rounded to parts of a period of slots, and a source's blocks are made
larger or smaller by what the rounding took or gave. The schedule then repeats
itself period after period, so one period is worked out and every block's slot
follows from it by arithmetic, in parallel and for any number of blocks.

Where there are too many sources for one schedule, hashed groups of them are
scheduled first, and the slots of a group are dealt to its sources by the same
rule. A source is then less than two blocks away from its share.
"""

from __future__ import annotations

import heapq
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklots.llm.numbering import with_start
from sparklots.llm.tables import stored

PERIOD = 1 << 14
BLOCK_BYTES = 64_000
#: Default weights grow with a source's size to this power, so small sources gain.
SMOOTHING = 0.7
#: Sources in one schedule that is sent to all tasks; it stays below 4 MB.
MAX_SOURCES = 100_000
#: Sources in a group, about, where there are more.
GROUP_SOURCES = 10_000


def period_shares(weights: list[float], period: int) -> list[int]:
    """``period`` slots dealt out by weight, at least one to each."""
    spare, total = period - len(weights), sum(weights)
    exact = [spare * w / total for w in weights]
    shares = [1 + int(x) for x in exact]
    by_rest = sorted(range(len(weights)), key=lambda i: (int(exact[i]) - exact[i], i))
    for i in by_rest[: period - sum(shares)]:
        shares[i] += 1
    return shares


def period_slots(shares: list[int]) -> list[list[int]]:
    """The slots of each source's blocks in one period, earliest deadline first."""
    period = sum(shares)
    released: list[list[tuple[int, int]]] = [[] for _ in range(period)]
    for source, share in enumerate(shares):
        for block in range(share):
            deadline = -(-(block + 1) * period // share)
            released[block * period // share].append((deadline, source))
    slots: list[list[int]] = [[] for _ in shares]
    waiting: list[tuple[int, int]] = []
    for slot, blocks in enumerate(released):
        for block in blocks:
            heapq.heappush(waiting, block)
        slots[heapq.heappop(waiting)[1]].append(slot)
    return slots


def mix_sources(
    documents: DataFrame, source: str = "source", key: str = "doc_id", size: Column | None = None,
    weights: dict[str | None, float] | None = None, block_size: int = BLOCK_BYTES,
) -> DataFrame:
    """``documents`` with their places in a mix that has the target weights.

    Adds slot (the block's place in the mix), start (where the document lies in
    its source, in units of ``size``) and epoch. Ordering by slot, epoch and
    start gives the mix. ``size`` says what weights refer to: UTF-8 bytes plus 1
    of the column text, unless given.

    The mix ends when every source has been used whole. No document is left
    out, and sources whose weight asks for more than they have start again: their
    documents appear at most once in each epoch, and the last epoch ends where the
    source has its share of the mix, to within a document. A source that weighs
    less than one slot in a period does not make the mix longer than one slot
    would. Without ``weights`` a source weighs its
    size to the power ``SMOOTHING``; a source that ``weights`` does not name
    weighs as little as the lightest named one. Documents without a source form
    one of their own. Columns slot, start and epoch are replaced.
    """
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1 if size is None else size
    documents = documents.drop("slot", "start", "epoch").withColumn("_bytes", size.cast("long"))
    sources = documents.groupBy(F.col(source).alias("_source")).agg(F.sum("_bytes").alias("_total"))
    known = sources.limit(MAX_SOURCES + 1).collect()
    if len(known) > MAX_SOURCES:
        schedule, groups = _grouped_schedule(sources, weights, block_size)
    else:
        kind = documents.schema[source].dataType.simpleString()
        schedule = F.broadcast(
            _small_table(
                documents.sparkSession, _schedule(known, weights, block_size),
                f"_source {kind}, _total long, _quota long, {_PLACES}",
            )
        )
        groups = None
    placed = with_start(documents, source, [key, "_bytes"], "start", F.col("_bytes"))
    mixed = (
        placed.join(schedule, F.col(source).eqNullSafe(F.col("_source")))
        .withColumn("epoch", F.explode(F.expr("sequence(0, cast((_quota - 1) div _total as int))")))
        .withColumn("_place", F.expr("epoch * _total + start"))
        .where("_place < _quota")
        .withColumn("_block", F.expr("floor(_place / _block_size)"))
        .withColumn("slot", _slot("_block", "_slots", "_period"))
    )
    if groups is not None:
        mixed = mixed.join(F.broadcast(groups), "_group").withColumn(
            "slot", _slot("slot", "_group_slots", "_group_period")
        )
    return mixed.drop(
        "_bytes", "_source", "_total", "_quota", "_block_size", "_slots", "_period", "_place", "_block",
        "_group", "_group_slots", "_group_period",
    )


_PLACES = "_block_size double, _slots array<int>, _period long"


def _small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """``rows`` as a DataFrame. They go over as Arrow data, which needs no Python workers to read."""
    names = [column.split()[0] for column in schema.split(", ")]
    table = pa.table({name: [row[i] for row in rows] for i, name in enumerate(names)})
    return spark.createDataFrame(table, schema)


def _slot(block: str, slots: str, period: str) -> Column:
    """The slot of a block, from the slots in one period."""
    return F.expr(f"{block} div size({slots}) * {period} + {slots}[cast({block} % size({slots}) as int)]")


def _period(count: int) -> int:
    return max(PERIOD, 1 << (8 * count).bit_length())


def _places(quotas: list[int], block_size: float) -> list[tuple[float, list[int], int]]:
    """Bytes a block, slots in a period and the period, for sources with ``quotas`` bytes in the mix."""
    period, total = _period(len(quotas)), sum(quotas)
    slots = period_slots(period_shares(quotas, period))
    return [
        (quota / total * period / len(own) * block_size, own, period)
        for quota, own in zip(quotas, slots, strict=True)
    ]


def _schedule(sources: list, weights: dict | None, block_size: int) -> list[tuple]:
    """One row per source: its bytes once and in the mix, and its places."""
    if not sources:
        return []
    sources = sorted(sources, key=lambda row: (row[0] is not None, row[0]))
    if weights:
        lightest = min(weights.values())
        wanted = [weights.get(name, lightest) for name, _ in sources]
    else:
        wanted = [size**SMOOTHING for _, size in sources]
    total, least = sum(wanted), 1 / _period(len(sources))
    length = max(size / max(w / total, least) for (_, size), w in zip(sources, wanted, strict=True))
    quotas = [max(size, round(length * w / total)) for (_, size), w in zip(sources, wanted, strict=True)]
    return [
        (*row, quota, *places)
        for row, quota, places in zip(sources, quotas, _places(quotas, block_size), strict=True)
    ]


def _grouped_schedule(
    sources: DataFrame, weights: dict | None, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """The schedule of each source within its group, and that of the groups."""
    spark, kind = sources.sparkSession, sources.schema["_source"].dataType.simpleString()
    if weights:
        named = _small_table(
            spark, [(name, float(w)) for name, w in weights.items()], f"_name {kind}, _weight double"
        )
        sources = sources.join(
            F.broadcast(named), F.col("_source").eqNullSafe(F.col("_name")), "left"
        ).drop("_name").fillna(float(min(weights.values())), "_weight")
    else:
        sources = sources.withColumn("_weight", F.pow("_total", F.lit(SMOOTHING)))
    sources = stored(sources, "mix_sources")
    count, total = sources.agg(F.count("*"), F.sum("_weight")).first()
    share = F.col("_weight") / total
    length = sources.agg(F.max(F.col("_total") / F.greatest(share, F.lit(1 / _period(count))))).first()[0]
    grouped = sources.select(
        "_source", "_total",
        F.greatest("_total", F.round(share * length).cast("long")).alias("_quota"),
        F.pmod(F.xxhash64("_source"), F.lit(math.ceil(count / GROUP_SOURCES))).alias("_group"),
    )
    groups = sorted(grouped.groupBy("_group").agg(F.sum("_quota")).collect())
    places = _places([quota for _, quota in groups], block_size)
    block_sizes = {group: size for (group, _), (size, _, _) in zip(groups, places, strict=True)}

    def within(table: pa.Table) -> pa.Table:
        table = table.sort_by("_source")
        rows = _places(table["_quota"].to_pylist(), block_sizes[table["_group"][0].as_py()])
        kinds = {"_block_size": pa.float64(), "_slots": pa.list_(pa.int32()), "_period": pa.int64()}
        for (name, type_), values in zip(kinds.items(), zip(*rows, strict=True), strict=True):
            table = table.append_column(name, pa.array(values, type_))
        return table

    return (
        grouped.groupBy("_group").applyInArrow(
            within, f"_source {kind}, _total long, _quota long, _group long, {_PLACES}"
        ),
        _small_table(
            spark,
            [(group, own, period) for (group, _), (_, own, period) in zip(groups, places, strict=True)],
            "_group long, _group_slots array<int>, _group_period long",
        ),
    )
