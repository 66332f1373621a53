"""Held-out accuracy of the quality and toxicity models on the stored tables."""

from pyspark.sql import functions as F
from rows import SCHEMA, documents

from sparklots.llm.jobs import toxic_documents
from sparklots.llm.quality import with_quality
from sparklots.llm.toxicity import with_toxicity
from sparklots.sources.tables import read_table


def test_toxicity_finds_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = read_table(spark, root, "labels").where("toxic is not null")
    found = toxic_documents(spark, root).where("held_out").join(labels, "doc_id")
    rates = {r.toxic: r.rate for r in found.groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()}
    assert rates[1] > 0.85 and rates[0] < 0.04


def test_quality_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    table, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    judged = with_quality(table, labels.where(~held_out)).where(held_out)
    truth = labels.select("doc_id", (F.col("quality") == 1).alias("good"))
    checked = judged.join(truth, "doc_id")
    right = checked.where((F.col("quality") >= 0.5) == F.col("good")).count()
    assert right >= 0.97 * checked.count() > 0


def test_models_take_odd_rows_and_missing_labels(spark):
    table = spark.createDataFrame(documents(), SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    some = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (3, None, None), (None, 1, 1), (1, 1, 0)], none.schema)
    for labels in (none, some):
        for judged, name in ((with_quality(table, labels), "quality"), (with_toxicity(table, labels), "toxicity")):
            assert judged.columns == [*table.columns, name]
            assert judged.where(F.col(name).between(0, 1)).count() == table.count()
            assert judged.limit(0).count() == 0
        assert with_quality(table.limit(0), labels).count() == 0
        assert with_toxicity(table.limit(0), labels).count() == 0


def test_toxicity_learnt_from_one_class(spark):
    table = spark.createDataFrame(documents(), SCHEMA).where("text like '% %'")
    for toxic in (0, 1):
        labels = spark.createDataFrame([(i, toxic) for i in range(9)], "doc_id long, toxic int")
        scores = [r.toxicity for r in with_toxicity(table, labels).where("text rlike '[a-z]'").collect()]
        assert max(abs(score - toxic) for score in scores) < 0.01
