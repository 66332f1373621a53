import corpus_pipeline
from rows import SCHEMA, documents

from sparklots.llm.tables import stored
from sparklots.sources.tables import read_table


def test_stages_pass_on_documents_and_end_in_token_files(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    table = read_table(spark, root, "documents")
    counts = [table.count()]
    docs = table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, root), "stage")
        assert docs.columns == table.columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] <= counts[4]
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    order = [r.doc_id for r in docs.orderBy(*corpus_pipeline.stored_order(docs)).collect()]
    assert [r.doc_id for r in tokens.orderBy("start").collect()] == order


def test_stages_take_odd_rows_and_empty_tables(spark, data_dir):
    table = spark.createDataFrame([*documents(), (None, "no id", None, None, None)], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, table, f"{data_dir}/sf0.001").count() > 0, name
        assert stage(spark, table.limit(0), f"{data_dir}/sf0.001").count() == 0, name


def test_columns_named_like_those_of_a_stage_keep_their_values(spark, data_dir):
    names = ["quality", "slot", "start", "epoch"]
    table = spark.createDataFrame(documents(), SCHEMA).selectExpr("*", *[f"-doc_id as {name}" for name in names])
    for stage in (corpus_pipeline.keep_good_quality, corpus_pipeline.interleave_sources):
        rows = stage(spark, table, f"{data_dir}/sf0.001").collect()
        assert rows and all(r[name] == -r.doc_id for r in rows for name in names)
