"""Whole jobs on the tables: what they return follows from their inputs or keeps the laws that they state."""

import glob
import json
import math
import os
from collections import Counter
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from glossa.operators.vocab import UNK_ID
from glossa.plans import evaluation, features, models, sinks
from glossa.session import read_table


def _largest_share(rows):
    return max(Counter(r.y for r in rows).values()) / len(rows)


def _test_articles(spark, tables_dir):
    return {r.article_id: r.y for r in features.stratified_split(spark, tables_dir).where("split = 'test'").collect()}


def _check_predictions(rows, wanted):
    assert {r.article_id: r.y for r in rows} == wanted and len(rows) == len(wanted)
    assert {r.prediction for r in rows} <= {0, 1, 2, 3}
    assert sum(r.y == r.prediction for r in rows) / len(rows) > _largest_share(rows) + 0.2


def test_logistic_regression_predicts_every_test_article_alike_each_time(spark, sf001):
    rows = models.train_logistic(spark, sf001).collect()
    _check_predictions(rows, _test_articles(spark, sf001))
    assert sorted(rows) == sorted(models.train_logistic(spark, sf001).collect())


def test_linear_svm_predicts_every_test_article(spark, sf001):
    _check_predictions(models.train_linear_svm(spark, sf001).collect(), _test_articles(spark, sf001))


def test_features_are_the_tokens_ids_cut_and_padded(spark, sf001):
    vocab, encoded = features.featurize_frames(spark, sf001)
    ids = {r.token: r.token_id for r in vocab.collect()}
    tokens = {r.article_id: r.tokens for r in features.tokenize_job(spark, sf001).collect()}
    split = {r.article_id: (r.split, r.y) for r in features.stratified_split(spark, sf001).collect()}
    rows = encoded.collect()
    assert {r.article_id: (r.split, r.y) for r in rows} == split and len(rows) == len(split)
    for r in rows:
        wanted = [ids.get(t, UNK_ID) for t in tokens[r.article_id][:128]]
        assert r.ids == wanted + [0] * (128 - len(wanted))
    seen = {t for a, (part, _) in split.items() if part == "train" for t in tokens[a]}
    assert set(ids) - {"<pad>", "<unk>"} <= seen  # nothing from dev or test


def test_preprocess_keeps_the_raw_text_beside_the_cleaned(spark, sf001):
    rows = {r.article_id: r for r in features.preprocess(spark, sf001).collect()}
    stored = {r.article_id: (r.split, r.label, r.description) for r in read_table(spark, sf001, "articles").collect()}
    assert {i: (r.split, r.label, r.raw_description) for i, r in rows.items()} == stored
    assert {i: r.description for i, r in rows.items()} == {r.article_id: r.cleaned for r in features.clean_text_job(spark, sf001).collect()}
    assert all("".join(r.tokens) == "".join(r.description.split()) and "" not in r.tokens for r in rows.values())


def test_labels_get_their_names_and_unknown_ones_are_reported(spark, sf001, caplog):
    names = {r.label: r.name for r in read_table(spark, sf001, "class_names").collect()}
    labels = {r.article_id: r.label for r in read_table(spark, sf001, "articles").where("label is not null").collect()}
    rows = features.name_labels(spark, sf001).collect()
    assert {r.article_id: r.class_name for r in rows} == {i: names[x] for i, x in labels.items() if x in names}
    unknown = {i for i, x in labels.items() if x not in names}
    assert unknown and {r.article_id for r in features.unnamed_labels(spark, sf001).collect()} == unknown
    assert str(min(unknown)) in caplog.text


def test_metrics_files_hold_what_was_evaluated(spark, sf001, monkeypatch, scratch):
    monkeypatch.setattr(sinks, "scratch_path", lambda spark, name: os.path.join(scratch, name))
    back = {r.run_id: r for r in sinks.write_metrics_json(spark, sf001).collect()}
    wanted = {r.run_id: r for r in evaluation.evaluate_frame(spark, sf001).collect()}
    lines = [json.loads(line) for path in glob.glob(f"{scratch}/metrics_json/*.json") for line in open(path)]
    assert len(lines) == len(wanted) == len(back)
    for x in lines:
        r = wanted[x["run_id"]]
        assert (x["accuracy"], x["macro_f1"], x["confusion_matrix"]) == (r.accuracy, r.macro_f1, r.confusion_matrix)
        assert back[r.run_id].confusion_matrix == r.confusion_matrix and back[r.run_id].macro_f1 == r.macro_f1


def test_network_stops_early_and_beats_the_largest_class(spark, sf001):
    row, predictions, result = models.train_and_measure(spark, sf001, "cnn")
    row, losses = row.first(), [h["dev_loss"] for h in result.history]
    best = min(range(len(losses)), key=losses.__getitem__)
    assert (row.epochs_run, row.best_epoch, row.best_dev_loss) == (len(losses), best + 1, losses[best])
    assert row.stopped_epoch == (best + 4 if best + 4 <= 30 else None) and row.best_dev_loss < math.log(4)
    rows = predictions.collect()
    assert {r.article_id for r in rows} == set(_test_articles(spark, sf001))
    assert row.test_accuracy == sum(r.y == r.prediction for r in rows) / len(rows) > _largest_share(rows)


def test_experiment_reports_both_networks_and_one_winner(spark, sf0001):
    rows = {r.model: r for r in models.run_experiment(spark, sf0001).collect()}
    assert set(rows) == {"cnn", "lstm"} and sum(r.is_best for r in rows.values()) == 1
    winner = max(rows.values(), key=lambda r: (r.macro_f1, r.model))
    n = features.stratified_split(spark, sf0001).where(F.col("split") == "test").count()
    assert winner.is_best and all(abs(r.accuracy - (1 - r.n_errors / n)) < 1e-9 for r in rows.values())


def test_experiment_trains_both_networks_at_once(spark, sf0001, monkeypatch):
    class BothStarted(Exception):
        pass

    both = Barrier(2, timeout=60)

    def started(*args, **settings):
        both.wait()
        raise BothStarted

    monkeypatch.setattr(models, "train_and_measure", started)
    with pytest.raises(BothStarted):
        models.run_experiment(spark, sf0001)
