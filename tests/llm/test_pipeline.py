"""The cleaning steps of a corpus on small tables."""

import os

import corpus_pipeline


def test_each_stage_keeps_the_columns_and_drops_only_what_it_should(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        docs = corpus_pipeline.stored(stage(spark, docs, odd_dir), "test")
        assert docs.columns == columns, name
        assert {r.doc_id for r in docs.select("doc_id").collect()} <= before
    assert docs.count() > 0
    coded = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert coded.count() == docs.count() and coded.where("n_tokens = 0 and ids is not null").count() == 0


def test_an_empty_table_passes_through(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
    assert docs.count() == 0
