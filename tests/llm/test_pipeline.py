"""The whole pipeline on real and odd rows."""

import corpus_pipeline
from glossa.session import read_table


def test_stages_keep_the_columns_and_shrink(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf0001)
        assert left.columns == docs.columns and left.count() <= docs.count(), name
        docs = left
    assert docs.count() > 50


def test_pipeline_runs(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).where("n_tokens is null").count() == 0
