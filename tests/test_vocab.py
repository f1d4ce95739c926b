from pyspark.sql import functions as F

from glossa.operators import vocab as V


def _docs(spark):
    return spark.createDataFrame(
        [(0, ["b", "a", "b"]), (1, ["c", "a", "d"]), (2, [])], "article_id long, tokens array<string>"
    )


def test_build_vocab_ties_by_first_appearance(spark):
    vocab = V.build_vocab(_docs(spark), max_tokens=5).orderBy("token_id").collect()
    assert [(r.token_id, r.token) for r in vocab] == [(0, "<pad>"), (1, "<unk>"), (2, "b"), (3, "a"), (4, "c")]
    assert [r.freq for r in vocab] == [0, 0, 2, 2, 1]


def test_tiny_vocab_keeps_reserved_only(spark):
    assert V.build_vocab(_docs(spark), max_tokens=2).count() == 2


def test_encode_and_pad(spark):
    docs = _docs(spark)
    vocab = V.build_vocab(docs, max_tokens=5)
    four = {r.article_id: r.ids for r in V.encode_and_pad(docs, vocab, 4).collect()}
    two = {r.article_id: r.ids for r in V.encode_and_pad(docs, vocab, 2).collect()}
    assert four == {0: [2, 3, 2, 0], 1: [4, 3, 1, 0], 2: [0, 0, 0, 0]}
    assert two == {0: [2, 3], 1: [4, 3], 2: [0, 0]}


def test_encode_tokens_unpadded_and_empty(spark):
    docs = _docs(spark)
    vocab = V.build_vocab(docs, max_tokens=5)
    got = {r.article_id: r.ids for r in V.encode_tokens(docs, vocab).collect()}
    assert got == {0: [2, 3, 2], 1: [4, 3, 1], 2: []}


def test_encoding_copies_no_kept_column_for_each_token(spark):
    docs = _docs(spark)
    vocab = V.build_vocab(docs, max_tokens=5)
    small, large = (V.encode_and_pad(docs, vocab, 4, vocab_is_small=s, keep=["tokens"]) for s in (True, False))
    assert sorted(small.collect()) == sorted(large.collect())
    assert "Generate" not in small._jdf.queryExecution().executedPlan().toString()


def test_token_counts(spark):
    got = {r.token: (r.n, r.n_docs, r.first_article_id) for r in V.token_counts(_docs(spark)).collect()}
    assert got == {"a": (2, 2, 0), "b": (2, 1, 0), "c": (1, 1, 1), "d": (1, 1, 1)}


def test_vocab_matches_python_counter_on_random_corpus(spark):
    import random
    from collections import Counter

    rng = random.Random(7)
    words = [f"w{i}" for i in range(40)]
    docs = [(i * 3 + 11, [rng.choice(words) for _ in range(rng.randint(0, 30))]) for i in range(60)]
    df = spark.createDataFrame(docs, "article_id long, tokens array<string>").repartition(7)
    counts, first = Counter(), {}
    for aid, toks in sorted(docs):
        for off, t in enumerate(toks):
            counts[t] += 1
            first.setdefault(t, (aid, off))
    ranked = sorted(counts, key=lambda t: (-counts[t], first[t]))[:18]
    got = V.build_vocab(df, max_tokens=20).where(F.col("token_id") >= 2).orderBy("token_id").collect()
    assert [r.token for r in got] == ranked


def test_counting_keeps_no_row_for_each_token_of_a_document(spark, monkeypatch):
    monkeypatch.setattr(V, "PORTION_TOKENS", 3)
    docs = spark.createDataFrame([(5, 0, ["b", "a", "b"]), (3, 1, ["c", "b"]), (4, 0, None), (2, 0, ["a", "b"]), (9, 1, [])],
                                 "article_id long, part int, tokens array<string>")
    counts = V.counts_by_token(docs, group="part")
    assert sorted(counts.collect()) == [(0, "a", 2, 2, 2, 0), (0, "b", 3, 2, 2, 1), (1, "b", 1, 1, 3, 1), (1, "c", 1, 1, 3, 0)]
    assert sorted(V.token_counts(docs).collect()) == [("a", 2, 2, 2), ("b", 4, 3, 2), ("c", 1, 1, 3)]
    assert "Generate" not in V.token_counts(docs)._jdf.queryExecution().executedPlan().toString()
