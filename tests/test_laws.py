"""Laws the jobs promise, checked on the sf0.01 tables."""

import math

import pytest
from pyspark.sql import functions as F

from glossa.plans import features, feed, history
from glossa.sources.corpus import distinct_articles, merge_latest, read_articles


def test_read_corpus_partitions_distinct_ids(spark, sf001):
    out = features.read_corpus(spark, sf001)
    quarantine = features.read_corpus_quarantine(spark, sf001)
    ids = {r.article_id for r in distinct_articles(read_articles(spark, sf001)).select("article_id").collect()}
    kept = [r.article_id for r in out.select("article_id").collect()]
    bad = [r.article_id for r in quarantine.select("article_id").collect()]
    assert len(kept) == len(set(kept))
    assert set(kept) | set(bad) == ids and not set(kept) & set(bad)
    assert {r.reason for r in quarantine.collect()} <= {"null_label", "bad_label"}


def test_split_dev_size(spark, sf001):
    split = features.stratified_split(spark, sf001)
    counts = {r.split: r.n for r in split.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = counts["train"] + counts["dev"]
    assert counts["dev"] == math.ceil(n / 10)


def test_class_shares_sum_to_one(spark, sf001):
    rows = features.class_distribution(spark, sf001).groupBy("split").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-12 for r in rows)


def test_token_count_total(spark, sf001):
    total = features.token_counts(spark, sf001).agg(F.sum("n")).first()[0]
    want = features.tokenize_job(spark, sf001).agg(F.sum("n_tokens")).first()[0]
    assert total == want


def test_approximations_within_bounds(spark, sf001):
    docs = features.tokenize_job(spark, sf001).join(
        distinct_articles(read_articles(spark, sf001)).select("article_id", "split"), "article_id")
    exact = {r.split: r.n for r in docs.select("split", F.explode("tokens").alias("t")).groupBy("split")
             .agg(F.countDistinct("t").alias("n")).collect()}
    for r in features.approx_distinct_tokens(spark, sf001).collect():
        assert abs(r.n_distinct_est - exact[r.split]) <= 0.02 * exact[r.split]
    lengths = {}
    for r in docs.select("split", "n_tokens").collect():
        lengths.setdefault(r.split, []).append(r.n_tokens)
    for r in features.approx_length_quantiles(spark, sf001).collect():
        values = sorted(lengths[r.split])
        n = len(values)
        assert r.n_docs == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_learning_curves_agree_with_early_stopping(spark, sf001):
    curves = history.learning_curves(spark, sf001).collect()
    stops = {r.run_id: r for r in history.early_stopping(spark, sf001).collect()}
    for r in curves:
        s = stops[r.run_id]
        assert r.is_best == (r.epoch == s.best_epoch)
        assert r.is_stop == (s.stopped_epoch is not None and r.epoch == s.stopped_epoch)


@pytest.mark.parametrize("n_expected", [3])
def test_epoch_batches_on_tables(spark, sf001, n_expected):
    b = features.epoch_batches(spark, sf001)
    per = b.groupBy("epoch").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("article_id").alias("d"),
                                 F.max("batch_no").alias("m")).collect()
    assert len(per) == n_expected
    for r in per:
        assert r.n == r.d and r.m == math.ceil(r.n / 256) - 1


def test_frequent_tokens_are_found_with_close_counts(spark, sf001):
    exact = {r.token: r.n for r in features.token_counts(spark, sf001).collect()}
    total = sum(exact.values())
    found = {r.token: r.n_est for r in features.approx_token_counts(spark, sf001).collect()}
    assert {t for t, n in exact.items() if n >= 0.001 * total} <= set(found)
    assert all(exact[t] >= 0.0009 * total and abs(n - exact[t]) <= 0.01 * exact[t] for t, n in found.items())


def test_merging_again_changes_nothing(spark, sf001):
    table = feed.upsert_corpus(spark, sf001)
    again = merge_latest(table, read_articles(spark, sf001)).select(*table.columns)
    assert table.count() == distinct_articles(read_articles(spark, sf001)).count()
    assert again.exceptAll(table).isEmpty() and table.exceptAll(again).isEmpty()


def test_clusters_agree_with_leakage_and_conflicts(spark, sf001):
    rows = features.duplicate_clusters(spark, sf001).collect()
    leaked = {r.article_id for r in features.split_leakage(spark, sf001).collect()}
    assert {r.article_id for r in rows if r.crosses_splits and r.split == "test"} == leaked
    assert len({r.cluster_id for r in rows if r.conflicting}) == features.conflicting_labels(spark, sf001).count()
