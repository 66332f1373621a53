"""The operators applied to the stored tables: ``job(spark, root, ...)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklots.llm.clustering import cluster_vectors
from sparklots.llm.decontamination import benchmark_overlap, is_contaminated
from sparklots.llm.exact_dedup import mark_copies
from sparklots.llm.mixing import mix_sources
from sparklots.llm.ngram_join import similar_documents
from sparklots.llm.quality import KEEP_FROM, with_quality
from sparklots.llm.quality_rules import with_rules
from sparklots.llm.sharding import assign_shards
from sparklots.llm.substring_dedup import remove_repeated_passages
from sparklots.llm.token_files import read_documents, write_tokens
from sparklots.llm.toxicity import with_toxicity
from sparklots.llm.url_filter import judge_urls
from sparklots.llm.vector_codes import compress_vectors
from sparklots.session import run_dir
from sparklots.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

#: The site rules the crawl is filtered by: host, path, verdict.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def tokenizer_json(path: str | None = None) -> str:
    """A tokenizer file's content; the word tokenizer in ``TOKENIZER_DIR`` unless a path is given."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER)).read_text(encoding="utf-8")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a mix of all sources, small ones raised."""
    documents = read_table(spark, root, "documents")
    return mix_sources(documents).select("doc_id", "source", "epoch", "slot", "start")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document.

    A fifth of the documents, by the checksum of their id, is held out from
    training, so that the scores there show what the model can do.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~held_out)
    return with_toxicity(documents, labels).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def document_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Every document's shard, its place there, and its shard once one more is added."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(documents, "doc_id", shards)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much each document shares with the benchmark's items."""
    overlap = benchmark_overlap(F.col("text"), read_table(spark, root, "benchmark"), "item_id", "text")
    return (
        read_table(spark, root, "documents")
        .select("doc_id", overlap.alias("overlap"))
        .select(
            "doc_id",
            "overlap.n_words",
            "overlap.n_hit",
            F.size("overlap.items").cast("long").alias("n_items"),
            F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
            is_contaminated(F.col("overlap")).alias("contaminated"),
            "overlap.longest_words",
            "overlap.longest_at",
        )
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is of good quality, and whether it is kept."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "source", "lang")
    judged = with_quality(documents, read_table(spark, root, "labels"))
    return judged.select(
        "doc_id", "source", "lang", "quality", (F.col("quality") >= KEEP_FROM).alias("kept")
    )


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of equal texts and the one that stays."""
    return mark_copies(read_table(spark, root, "documents"))


def token_index(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and list where each one is in them."""
    path = run_dir(spark, "tokens")
    write_tokens(
        read_table(spark, root, "documents"), path, tokenizer_json(tokenizer), END_OF_DOCUMENT
    )
    return read_documents(spark, path)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The site rule that decides about each page, and its verdict."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, root, "documents"), words=3, percent=90)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    return remove_repeated_passages(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as eight codebook entries, and how far off that is."""
    codes = compress_vectors(read_table(spark, root, "embeddings"))
    return codes.withColumnRenamed("group_error", "label_error")


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The counts behind the quality rules for every document, and whether it is kept."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return with_rules(documents, read_table(spark, root, "labels"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding."""
    return cluster_vectors(read_table(spark, root, "embeddings"))
