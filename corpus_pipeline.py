"""From raw documents to token files: the stages of a training corpus.

``run`` applies the stages to the documents table. Each stage's result is written
as Parquet and read back as the next one's input, so a stage can be looked at or
repeated by itself. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklots.llm.decontamination import remove_contaminated
from sparklots.llm.jobs import END_OF_DOCUMENT, tokenizer_json
from sparklots.llm.mixing import mix_sources
from sparklots.llm.ngram_join import similar_documents
from sparklots.llm.quality import KEEP_FROM, with_quality
from sparklots.llm.tables import stored
from sparklots.llm.token_files import read_documents, write_tokens
from sparklots.session import run_dir
from sparklots.sources.tables import read_table


#: Whole texts go to Python tasks in batches of this size, so that a task holds few at once.
TEXT_BATCH = "4m"


def _in_small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", TEXT_BATCH)


def keep_good_quality(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents whose form and site speak for good quality."""
    _in_small_batches(spark)
    judged = with_quality(documents, read_table(spark, root, "labels"), name="_good")
    return judged.where(F.col("_good") >= KEEP_FROM).drop("_good")


def keep_one_of_near_copies(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies.

    Copies share eight tenths of their five-word shingles. Documents without
    an id stay.
    """
    _in_small_batches(spark)
    dropped = stored(
        similar_documents(documents).where("doc_id != component_id").select("doc_id").distinct(),
        "near_copies",
    )
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)


def drop_benchmark_passages(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents that are not contaminated by the benchmark."""
    _in_small_batches(spark)
    return remove_contaminated(documents, read_table(spark, root, "benchmark"))


def interleave_sources(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents in the order of the mix, part file after part file.

    Small sources are raised: their documents appear again until the largest
    source, for its weight, has been used whole.
    """
    order = ["slot", "epoch", "start"]
    # Columns of documents that have these names keep their values under others meanwhile.
    own = documents.withColumnsRenamed({name: f"_own_{name}" for name in order})
    mixed = mix_sources(own).repartitionByRange(*order).sortWithinPartitions(*order)
    return mixed.select(own.columns).toDF(*documents.columns)


def stored_order(documents: DataFrame) -> list[Column] | None:
    """Sort keys for the order in which files hold the rows; None for tables not read from files."""
    name, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    try:
        documents.select(name, row)
    except AnalysisException:
        return None
    return [F.char_length(name), name, row]


def write_token_files(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Token files in the order of the table, and where each document is in them."""
    _in_small_batches(spark)
    path = run_dir(spark, "tokens")
    write_tokens(documents, path, tokenizer_json(), END_OF_DOCUMENT, stored_order(documents))
    return read_documents(spark, path)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", interleave_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table under ``root``; returns the last one's result."""
    documents = read_table(spark, root, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, root), name.replace(" ", "_"))
    return documents
