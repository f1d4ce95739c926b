"""Named jobs that ask whether labels, splits and test results can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glossa.functions.scoring import max_softmax, softmax_at
from glossa.functions.text import tokens_of
from glossa.operators import bootstrap, calibration, linear, neural, sampling, slices, training
from glossa.operators import errors as err_ops
from glossa.operators import evaluation as ev_ops
from glossa.operators import vocab as vocab_ops
from glossa.operators.vocab_groups import group_token_counts, vocabs_before, vocabs_without_fold
from glossa.plans.common import DEV_FRACTION, MAX_TOKENS, SEQ_LEN, with_tokens
from glossa.plans.evaluation import evaluated
from glossa.plans.features import split_leakage
from glossa.plans.models import run_folder
from glossa.session import join_checked, read_table, scratch_path, write_and_reload
from glossa.sources.corpus import distinct_articles, labelled_articles, read_articles, read_class_names

FOLDS = 5


def label_noise_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shipped training article judged by a model that saw neither it nor a copy of it.

    A low p_label, the probability of the article's own label, marks a doubtful label. Articles with the same tokens share a
    fold, and each fold is judged by a logistic regression on TF-IDF features of the other folds.
    """
    docs = with_tokens(labelled_articles(read_articles(spark, tables_dir)).where(F.col("split") == "train"))
    drawn = F.when(F.size("tokens") > 0, F.xxhash64("tokens")).otherwise(F.xxhash64("article_id"))
    rows = write_and_reload(docs.select("article_id", "y", "tokens", F.pmod(drawn, F.lit(FOLDS)).cast("int").alias("fold")),
                            scratch_path(spark, "folds"))
    vocabs = write_and_reload(vocabs_without_fold(group_token_counts(rows, "fold"), FOLDS, MAX_TOKENS), scratch_path(spark, "fold_vocabs"))
    judged = linear.judge_unseen(rows, vocabs, "fold", lambda fold: F.col("fold") != fold, ["article_id", "fold"])
    return _union(judged, rows.select("article_id", "fold", "y", F.lit(0).alias("prediction"), F.lit(0.0).alias("p_label")))


def _union(parts: list[DataFrame], empty: DataFrame) -> DataFrame:
    """All parts together; without any, no rows with the columns of `empty`."""
    out = parts[0] if parts else empty.limit(0)
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def rolling_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each month of arrival, how well a model fitted on all earlier months classifies its articles.

    The predictions by article are written as a table of their own.
    """
    docs = with_tokens(labelled_articles(read_articles(spark, tables_dir)))
    month = F.trunc(F.to_date("ingested_at"), "month")
    rows = write_and_reload(docs.select("article_id", "y", "tokens", month.alias("month")), scratch_path(spark, "months"))
    by_class = rows.groupBy("month", "y").count()
    months = sorted(r.month for r in by_class.select("month").distinct().collect())
    vocabs = write_and_reload(vocabs_before(group_token_counts(rows, "month"), months, MAX_TOKENS), scratch_path(spark, "month_vocabs"))
    judged = linear.judge_unseen(rows, vocabs, "month", lambda m: F.col("month") < F.lit(m), ["article_id", "month"])
    empty = rows.select("article_id", "month", "y", F.lit(0).alias("prediction"), F.lit(0.0).alias("p_label"))
    predicted = write_and_reload(_union(judged, empty), scratch_path(spark, "backtest_predictions"))
    # A few rows for each month and class: labels so far, and the most frequent of them.
    classes = spark.createDataFrame([(m, y) for m in months for y in range(neural.NUM_CLASSES)], "month date, y int")
    counts = classes.join(by_class, ["month", "y"], "left").fillna(0, ["count"])
    earlier = counts.withColumn("before", F.sum("count").over(Window.partitionBy("y").orderBy("month")) - F.col("count"))
    majority = earlier.groupBy("month").agg(F.sum("before").alias("n_train"), F.max(F.struct("before", -F.col("y"), "count")).alias("top"))
    measured = predicted.groupBy("month").agg(F.count("y").alias("n_test"), F.avg((F.col("y") == F.col("prediction")).cast("double")).alias("accuracy"))
    return measured.join(F.broadcast(majority), "month").select(
        "month", "n_train", "n_test", "accuracy", (F.col("top.count") / F.col("n_test")).alias("majority_accuracy"))


def winner_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's macro-F1, the range it could have by chance, and how often it would win."""
    ev = write_and_reload(evaluated(spark, tables_dir), scratch_path(spark, "evaluated"))
    f1 = write_and_reload(bootstrap.redrawn_macro_f1(ev), scratch_path(spark, "redraws"))
    actual = ev_ops.macro_f1(ev_ops.confusion_counts(ev)).select("run_id", "macro_f1")
    return actual.join(bootstrap.winner_confidence(f1), "run_id")


def _wins(metric: str) -> F.Column:
    """True for the run with the largest value, the larger run_id on a tie."""
    best = F.max(F.when(F.col(metric).isNotNull(), F.struct(metric, "run_id"))).over(Window.partitionBy())
    return F.coalesce(best["run_id"] == F.col("run_id"), F.lit(False))


def leak_free_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's metrics with and without the test articles whose text also stands in the training data."""
    leaked = write_and_reload(split_leakage(spark, tables_dir).select("article_id", F.lit(True).alias("leaked")), scratch_path(spark, "leaked"))
    ev = join_checked(evaluated(spark, tables_dir), leaked, "article_id", "left")
    counts = write_and_reload(ev.groupBy("run_id", "leaked", "y", "prediction").agg(F.count("y").alias("n")), scratch_path(spark, "confusion"))

    def measured(rows: DataFrame, prefix: str) -> DataFrame:
        rows = rows.groupBy("run_id", "y", "prediction").agg(F.sum("n").alias("n"))
        right = F.sum(F.when(F.col("y") == F.col("prediction"), F.col("n")).otherwise(0))
        shares = rows.groupBy("run_id").agg((right / F.sum("n")).alias(f"{prefix}accuracy"))
        return shares.join(ev_ops.macro_f1(rows).select("run_id", F.col("macro_f1").alias(f"{prefix}macro_f1")), "run_id")

    sizes = counts.groupBy("run_id").agg(F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("leaked"), F.col("n"))), F.lit(0)).alias("n_leaked"))
    both = sizes.join(measured(counts, ""), "run_id").join(measured(counts.where("leaked is null"), "clean_"), "run_id", "left")
    return both.select("run_id", "n", "n_leaked", "accuracy", "macro_f1", "clean_accuracy", "clean_macro_f1",
                       _wins("macro_f1").alias("wins"), _wins("clean_macro_f1").alias("clean_wins"))


def error_report_without_text(spark: SparkSession, tables_dir: str, n_samples: int = 20) -> DataFrame:
    """Sampled errors of each run by class name only, for readers who must not see the articles."""
    sample = err_ops.sample_errors(err_ops.filter_errors(evaluated(spark, tables_dir)), n_samples)
    names = read_class_names(spark, tables_dir).select((F.col("label") - 1).alias("y"), F.col("name").alias("true_label"))
    guesses = names.toDF("prediction", "predicted_label")
    return sample.join(F.broadcast(names), "y", "left").join(F.broadcast(guesses), "prediction", "left").select(
        "run_id", F.col("article_id").alias("pos"), "true_label", "predicted_label")


def held_out_sides(articles: DataFrame) -> DataFrame:
    """(article_id, y, tokens, split) of all distinct articles: y is 1 for shipped test articles, split is dev for a tenth of each side."""
    sides = with_tokens(distinct_articles(articles)).select(
        "article_id", (F.col("split") == "test").cast("int").alias("y"), "tokens", F.lit("train").alias("split"))
    return sampling.stratified_split(sides, fraction=DEV_FRACTION, label="y")


def split_shift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a network can tell test articles from training articles; an AUC near 0.5 says that it can't.

    The score of every held-out article is written as a table of its own.
    """
    rows = write_and_reload(held_out_sides(read_articles(spark, tables_dir)), scratch_path(spark, "sides"))
    vocab = write_and_reload(vocab_ops.build_vocab(rows.where("split = 'train'"), max_tokens=MAX_TOKENS).coalesce(1), scratch_path(spark, "vocab"))
    features = write_and_reload(vocab_ops.encode_and_pad(rows, vocab, SEQ_LEN, keep=["split", "y"]), scratch_path(spark, "features"))
    cfg = training.TrainConfig("cnn", vocab.count(), max_epochs=2, num_classes=2)
    trained = training.train(features.where("split = 'train'"), cfg, run_folder(features, cfg))
    held = features.where("split = 'dev'")
    scored = neural.score(held, trained.params).join(held.select("article_id", "y"), "article_id")
    scored = write_and_reload(scored.select("article_id", F.col("y").alias("side"), softmax_at("logits", F.lit(1)).alias("score")), scratch_path(spark, "side_scores"))
    return ev_ops.auc(scored.select("score", (F.col("side") == 1).alias("positive"))).toDF("n_train", "n_test", "auc")


def calibrate_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scored row's confidence, and how often its run is right at that confidence.

    The function is learned on half of the articles and written for use on new scores; so is the mean squared error of both numbers on the other half.
    """
    held_out = F.substring(sampling.md5_key(sampling.SPLIT_SEED), 1, 1) > "7"
    ev = evaluated(spark, tables_dir, with_logits=True).where("logits is not null")
    rows = write_and_reload(ev.select("run_id", "article_id", F.round(max_softmax("logits"), 6).alias("confidence"),
                                      (F.col("y") == F.col("prediction")).alias("right"), held_out.alias("held_out")), scratch_path(spark, "confidences"))
    curves = write_and_reload(calibration.calibration_curves(rows), scratch_path(spark, "calibration_curves"))
    out = rows.join(curves, ["run_id", "confidence"])
    error = lambda column: F.avg(F.pow(F.col(column) - F.col("right").cast("int"), 2)).alias(f"{column}_error")
    out.where("held_out").groupBy("run_id").agg(error("confidence"), error("calibrated")).write.parquet(scratch_path(spark, "calibration_errors"))
    return out.select("run_id", "article_id", "confidence", "calibrated", "held_out")


def weak_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combinations of source, month, length and class in which a run errs more often than chance explains."""
    length = ev_ops.length_bucket(F.size(tokens_of("description")))
    month = F.trunc(F.to_date("published_at"), "month")
    articles = read_articles(spark, tables_dir).select("article_id", "label", "source", month.alias("month"), length.alias("length"))
    ev = ev_ops.evaluated_rows(read_table(spark, tables_dir, "scores"), articles, ["source", "month", "length"])
    return slices.weak_slices(ev.withColumn("label", F.col("y") + 1), ["source", "month", "length", "label"])
