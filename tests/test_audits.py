"""Audits of labels, splits and results: planted faults are found, and stated laws hold."""

import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from glossa.operators import bootstrap
from glossa.operators.evaluation import auc
from glossa.operators.vocab import build_vocab
from glossa.plans import audits
from glossa.plans.common import with_tokens
from glossa.sources.corpus import distinct_articles, labelled_articles, read_articles


def _docs(spark):
    pick = random.Random(4)
    rows = [(i, i % 3, [pick.choice("abcdefg") for _ in range(pick.randrange(6))]) for i in range(60)]
    return spark.createDataFrame(rows, "article_id long, fold int, tokens array<string>")


def _ranked(vocabs, group, value):
    return [(r.token, r.df) for r in vocabs.where(F.col(group) == value).orderBy("position").collect()]


def _counted_anew(docs, max_tokens):
    tokens = [r.token for r in build_vocab(docs, max_tokens).where("token_id > 1").orderBy("token_id").collect()]
    held = Counter(t for r in docs.collect() for t in set(r.tokens))
    return [(t, held[t]) for t in tokens]


def test_planted_wrong_labels_get_a_low_probability(spark, sf001, scratch):
    articles = distinct_articles(read_articles(spark, sf001)).where("label between 1 and 4 and length(description) > 80")
    planted = F.xxhash64("article_id") % 40 == 0  # their labels are made wrong for this test
    articles.withColumn("label", F.when(planted, F.col("label") % 4 + 1).otherwise(F.col("label"))).write.parquet(f"{scratch}/articles.parquet")
    rows = audits.label_noise_audit(spark, scratch).withColumn("planted", planted).collect()
    assert len(rows) == articles.where("split = 'train'").count() == len({r.article_id for r in rows})
    assert all(0 <= r.p_label <= 1 and (r.prediction == r.y or r.p_label <= 0.5) for r in rows)
    low = {flag: np.mean([r.p_label < 0.3 for r in rows if r.planted == flag]) for flag in (True, False)}
    assert low[True] > 0.75 and low[False] < 0.15
    tokens = {r.article_id: tuple(r.tokens) for r in with_tokens(articles).select("article_id", "tokens").collect()}
    folds, guesses = defaultdict(set), defaultdict(set)
    for r in rows:
        folds[tokens[r.article_id]].add(r.fold)
        guesses[tokens[r.article_id]].add(r.prediction)
    assert len(folds) < len(rows) and all(len(x) == 1 for x in [*folds.values(), *guesses.values()])


def test_later_months_change_no_earlier_row(spark, sf001, tmp_path_factory):
    results = []
    for end in ("2024-05-01", "2024-06-01"):
        folder = str(tmp_path_factory.mktemp("months"))
        read_articles(spark, sf001).where(F.col("ingested_at") < F.lit(end)).write.parquet(f"{folder}/articles.parquet")
        results.append(sorted(audits.rolling_backtest(spark, folder).collect()))
    short, long = results
    assert short and long[: len(short)] == short and len(long) == len(short) + 1
    assert all(b.n_train == a.n_train + a.n_test for a, b in zip(long, long[1:]))
    rows = labelled_articles(read_articles(spark, sf001)).where(F.col("ingested_at") < "2024-06-01").select("label", F.date_trunc("month", "ingested_at").alias("m")).collect()
    last = max(r.m for r in rows)
    earlier = Counter(r.label for r in rows if r.m < last)
    top = min(earlier, key=lambda c: (-earlier[c], c))
    assert long[-1].majority_accuracy == pytest.approx(np.mean([r.label == top for r in rows if r.m == last]))
    share = lambda column: sum(getattr(r, column) * r.n_test for r in long)
    assert share("accuracy") > share("majority_accuracy")


def _macro_f1(y, p):
    scores = [2 * np.sum((y == c) & (p == c)) / (np.sum(y == c) + np.sum(p == c)) for c in np.union1d(y, p)]
    return np.mean(scores)


def test_redraws_agree_with_plain_resampling(spark):
    rng = np.random.default_rng(8)
    y = rng.integers(0, 4, 250)
    runs = {r: np.where(rng.random(250) < right, y, rng.integers(0, 4, 250)) for r, right in ((1, 0.6), (2, 0.63), (3, 0.2))}
    ev = spark.createDataFrame([(r, a, int(y[a]), int(p[a])) for r, p in runs.items() for a in range(250)], "run_id long, article_id long, y int, prediction int")
    f1 = bootstrap.redrawn_macro_f1(ev).persist()
    found = {r.run_id: r for r in bootstrap.winner_confidence(f1).collect()}
    plain = np.array([[_macro_f1(y[d], p[d]) for p in runs.values()] for d in rng.integers(0, 250, (4000, 250))])
    for k, r in enumerate(runs):
        low, high = np.quantile(plain[:, k], [0.025, 0.975])
        assert abs(found[r].low - low) < 0.1 * (high - low) and abs(found[r].high - high) < 0.1 * (high - low)
        assert abs(found[r].p_best - np.mean(plain.argmax(1) == k)) < 0.05
    assert sum(r.p_best for r in found.values()) == pytest.approx(1)
    assert sorted(bootstrap.redrawn_macro_f1(ev.repartition(5)).collect()) == sorted(f1.collect())


def test_auc_equals_pair_counting(spark):
    pick = random.Random(6)
    rows = [(pick.choice([0.0, 0.25, 0.2501, 0.5, 1.0, pick.random()]), pick.random() < 0.4) for _ in range(300)]
    pairs = [(p > n) + (p == n) / 2 for p, x in rows if x for n, z in rows if not z]
    found = auc(spark.createDataFrame(rows, "score double, positive boolean")).first()
    assert found.auc == pytest.approx(np.mean(pairs)) and found.n_negative * found.n_positive == len(pairs)
    alone = auc(spark.createDataFrame([(0.5, True)], "score double, positive boolean")).first()
    assert tuple(alone) == (0, 1, None)


def test_split_shift_is_seen_only_where_it_is(spark, sf001, scratch):
    articles = distinct_articles(read_articles(spark, sf001))
    plain = audits.split_shift_check(spark, sf001).first()
    assert abs(plain.auc - 0.5) < 4 * ((plain.n_train + plain.n_test + 1) / (12 * plain.n_train * plain.n_test)) ** 0.5
    marked = F.when(F.col("split") == "test", F.lit("overnight overnight overnight overnight overnight overnight")).otherwise(F.col("description"))
    articles.withColumn("description", marked).write.parquet(f"{scratch}/articles.parquet")
    assert audits.split_shift_check(spark, scratch).first().auc > 0.9


def test_redraws_hold_the_cells_of_one_row_at_a_time():
    runs, rows = 50, 2000
    cells = pa.array([[{"run_id": r, "y": 0, "prediction": i % 2} for r in range(runs)] for i in range(rows)],
                     pa.list_(pa.struct([("run_id", pa.int64()), ("y", pa.int32()), ("prediction", pa.int32())])))
    batch = pa.record_batch([pa.array([1] * rows), pa.array(range(rows)), cells], names=["n", "key", "cells"])
    tracemalloc.start()
    found = list(bootstrap._draws(20, 1)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(len(b) for b in found) == 2 * runs
    assert peak < 40 * runs * rows  # a Python object for each cell takes several times as much
