"""Exact deduplication in two passes over a Bloom filter.

The first pass sets, in a filter of fixed size, the bits that more than one
row hashes to. A row with any of its bits unset is certainly unique: in the
second pass it goes straight to the result. Only the other rows are shuffled
and compared by full digest, so the filter never decides that rows are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklots.llm.tables import stored

#: The filter is broadcast: at most FILTER_BITS / 64 rows of two longs (16 MB).
#: Beyond some ten million rows it fills up and more unique rows are compared.
FILTER_BITS = 2**26
WHITE_SPACE = " \t\n\x0b\f\r"


def without_white_space(text: Column) -> Column:
    """``text`` without ASCII white space; null becomes the empty string."""
    text = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def repeated_bits(digests: DataFrame, digest: str, bits: int = FILTER_BITS) -> DataFrame:
    """The filter of digests that may occur twice: rows (word, mask) of 64 bits each.

    Each digest has two bits. What is shuffled is a bit's number with its count
    in a task, never a row.
    """
    cells = digests.select(F.explode(F.array(*_cells(digest, bits))).alias("cell"))
    repeated = cells.groupBy("cell").count().where("count > 1")
    return repeated.groupBy(F.expr("cell div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(cell % 64 as int))")).alias("mask")
    )


def _cells(digest: str, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(salt)), F.lit(bits)) for salt in (1, 2)]


def mark_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, keep_id, group_size, kept, text_sha256.

    Texts are equal when they match without their white space; a null text
    counts as empty, and empty texts are copies of each other. Of equal texts
    the one with the most characters stays, then the one with the smallest key.
    Other columns of ``documents`` are neither read nor returned. Where a key is
    repeated with equal texts, its rows share the decision.
    """
    digests = stored(
        documents.select(
            F.col(key).alias("id"),
            F.char_length(F.coalesce(F.col(text), F.lit(""))).alias("length"),
            F.sha2(without_white_space(F.col(text)), 256).alias("text_sha256"),
        ),
        "text_digests",
    )
    bloom = stored(repeated_bits(digests, "text_sha256"), "repeated_bits")
    tested = digests
    for number, cell in enumerate(_cells("text_sha256", FILTER_BITS)):
        masks = bloom.select(F.col("word").alias("_word"), F.col("mask").alias(f"_mask{number}"))
        tested = (
            tested.withColumn("_cell", cell)
            .join(F.broadcast(masks), F.expr("_cell div 64 = _word"), "left")
            .withColumn(
                f"_set{number}",
                F.expr(f"coalesce(_mask{number} & shiftleft(1L, cast(_cell % 64 as int)), 0L) != 0"),
            )
            .drop("_cell", "_word", f"_mask{number}")
        )
    maybe_repeated = F.col("_set0") & F.col("_set1")
    unique = tested.where(~maybe_repeated).select(
        "id",
        F.col("id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
    )
    suspects = tested.where(maybe_repeated).select("id", "length", "text_sha256")
    groups = suspects.groupBy("text_sha256").agg(
        F.min(F.struct((-F.col("length")).alias("rank"), F.col("id"))).alias("first"),
        F.count("*").alias("group_size"),
    )
    compared = suspects.join(groups, "text_sha256").select(
        "id",
        F.col("first.id").alias("keep_id"),
        "group_size",
        F.col("id").eqNullSafe(F.col("first.id")).alias("kept"),
        "text_sha256",
    )
    return unique.unionByName(compared).withColumnRenamed("id", key)
