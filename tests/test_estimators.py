import numpy as np
from glossa.operators.estimators import VocabularyEncoder


def test_encoder_fit_transform(spark):
    docs = spark.createDataFrame([(0, ["b", "a", "b"]), (1, ["c", "a", "d"]), (2, [])],
                                 "article_id long, tokens array<string>")
    model = VocabularyEncoder(maxTokens=5, sequenceLength=4).fit(docs)
    got = {r.article_id: r.ids for r in model.transform(docs).collect()}
    assert got == {0: [2, 3, 2, 0], 1: [4, 3, 1, 0], 2: [0, 0, 0, 0]}
