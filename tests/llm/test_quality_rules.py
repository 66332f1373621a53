"""Quality rules: counts against plain Python, verdicts on held-out labels."""

import re

from pyspark.sql import functions as F
from rows import SCHEMA, documents

from sparklots.llm.jobs import rule_verdicts
from sparklots.llm.quality_rules import with_rules
from sparklots.sources.tables import read_table

LABELS = "doc_id long, quality int"


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)), len(covered), failed,
    )


def test_counts_equal_plain_python(spark):
    odd = ["a a a a a", "x y z x y z", "one\n\none\n one\none", "#*$%&|<> 𝒳# é", "a b c\na b c " * 40, None]
    texts = [row[1] for row in documents(count=40) if len(row[1] or "") < 20_000] + odd
    table = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    labels = spark.createDataFrame([], LABELS)
    found = {r.doc_id: tuple(r)[1:7] for r in with_rules(table, labels).collect()}
    assert found == {i: counts(t) for i, t in enumerate(texts)}


def test_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    table, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    judged = with_rules(table, labels.where(~held_out)).where(held_out & ~F.col("base_failed"))
    rates = {r.quality: r.rate for r in judged.drop("quality").join(labels, "doc_id").groupBy("quality")
             .agg(F.avg(F.col("kept").cast("int")).alias("rate")).collect()}
    assert rates[1] > 0.99 and rates[0] < 0.1


def test_one_class_no_labels_and_odd_rows(spark, data_dir):
    table = spark.createDataFrame(documents(), SCHEMA)
    long_texts = F.size(F.split("text", r"\s+")) > 60
    for rows, kept in (([], True), ([(1, 1), (2, 1), (None, 0)], True), ([(1, 0), (2, 0), (3, None)], False)):
        judged = with_rules(table.where(long_texts), spark.createDataFrame(rows, LABELS))
        assert {r.kept for r in judged.where("not base_failed").collect()} == {kept}
    assert with_rules(table.limit(0), spark.createDataFrame([], LABELS)).count() == 0
    root = f"{data_dir}/sf0.001"
    assert rule_verdicts(spark, root).count() == read_table(spark, root, "documents").count()
