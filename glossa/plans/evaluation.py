"""Named jobs that measure runs from their stored test-set scores.

Evaluated rows of a run are its score rows (repeats once) for labelled articles, with
the prediction taken from the model's label or else the first largest logit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glossa.functions.text import clean_text, tokenize
from glossa.operators import errors as err_ops
from glossa.operators import evaluation as ev_ops
from glossa.session import join_checked, read_table, scratch_path, write_and_reload
from glossa.sources.corpus import distinct_articles, read_articles, read_class_names


def _scores(spark, tables_dir):
    return read_table(spark, tables_dir, "scores")


def _runs(spark, tables_dir):
    return read_table(spark, tables_dir, "runs").select("run_id", F.lower(F.col("model")).alias("model"))


def evaluated(spark: SparkSession, tables_dir: str, extra: list[str] | None = None,
              with_logits: bool = False) -> DataFrame:
    return ev_ops.evaluated_rows(_scores(spark, tables_dir), read_articles(spark, tables_dir), extra, with_logits)


def _names(spark, tables_dir, label_col, name_col):
    names = read_class_names(spark, tables_dir)
    return F.broadcast(names.select((F.col("label") - 1).alias(label_col), F.col("name").alias(name_col)))


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = ev_ops.predictions(_scores(spark, tables_dir)).dropDuplicates(ev_ops.SCORE_KEY)
    return preds.join(_runs(spark, tables_dir), "run_id", "left").select(
        "run_id", "model", "article_id", "prediction"
    )


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    acc = ev_ops.accuracy(evaluated(spark, tables_dir))
    return acc.join(_runs(spark, tables_dir), "run_id", "left").select(
        "run_id", "model", "n", "n_correct", "accuracy"
    )


def macro_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev_ops.macro_f1(ev_ops.confusion_counts(evaluated(spark, tables_dir)))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev_ops.dense_confusion(ev_ops.confusion_counts(evaluated(spark, tables_dir)))


def confusion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pyspark.sql import Window

    dense = confusion_matrix(spark, tables_dir)
    row_total = F.sum("n").over(Window.partitionBy("run_id", "y"))
    rate = F.coalesce(F.try_divide(F.col("n"), row_total), F.lit(0.0)).cast("double")
    return (
        dense.withColumn("rate", rate)
        .join(_names(spark, tables_dir, "y", "true_name"), "y", "left")
        .join(_names(spark, tables_dir, "prediction", "predicted_name"), "prediction", "left")
        .select("run_id", "true_name", "predicted_name", "n", "rate")
    )


def evaluate_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = ev_ops.evaluate(evaluated(spark, tables_dir))
    return ev.join(_runs(spark, tables_dir), "run_id", "left").select(
        "run_id", "model", "accuracy", "macro_f1", "confusion_matrix"
    )


def evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One metrics record per run, also written as one JSON record per run."""
    from glossa.sources import sinks

    metrics = write_and_reload(evaluate_frame(spark, tables_dir), scratch_path(spark, "evaluate"))
    sinks.write_json_records(metrics.repartition("run_id"), scratch_path(spark, "metrics_json"))
    return metrics


def best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    f1 = macro_f1(spark, tables_dir)
    best = ev_ops.best_run(f1)
    return best.join(_runs(spark, tables_dir), "run_id", "left").select("run_id", "model", "macro_f1")


def per_class_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = ev_ops.class_scores(ev_ops.confusion_counts(evaluated(spark, tables_dir)))
    return scores.join(_names(spark, tables_dir, "c", "class_name"), "c", "left").select(
        "run_id", "class_name", "support", "n_pred", "tp", "precision", "recall", "f1"
    )


def metrics_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev_ops.accuracy_by(evaluated(spark, tables_dir, extra=["source"]), ["source"])


def accuracy_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = evaluated(spark, tables_dir, extra=["published_at"]).where(F.col("published_at").isNotNull())
    ev = ev.withColumn("month", F.trunc(F.to_date("published_at"), "month"))
    return ev_ops.accuracy_by(ev, ["month"]).select("run_id", "month", "n", "n_correct", "accuracy")


def accuracy_by_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    bucket = ev_ops.length_bucket(F.size(tokenize(clean_text("description"))))
    articles = read_articles(spark, tables_dir).select("article_id", "label", bucket.alias("bucket"))
    ev = ev_ops.evaluated_rows(_scores(spark, tables_dir), articles, ["bucket"])
    return ev_ops.accuracy_by(ev, ["bucket"]).select("run_id", "bucket", "n", "n_correct", "accuracy")


def model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev_ops.model_agreement(evaluated(spark, tables_dir))


def top_confusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    top = ev_ops.top_confusions(ev_ops.confusion_counts(evaluated(spark, tables_dir)), k=3)
    return (
        top.join(_names(spark, tables_dir, "y", "true_name"), "y", "left")
        .join(_names(spark, tables_dir, "prediction", "predicted_name"), "prediction", "left")
        .select("run_id", "rank", "true_name", "predicted_name", "n")
    )


def calibration_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev_ops.calibration_bins(evaluated(spark, tables_dir, with_logits=True))


def mean_cross_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev_ops.mean_cross_entropy(_scores(spark, tables_dir), read_articles(spark, tables_dir))


def named_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = evaluated(spark, tables_dir)
    checked = ev.withColumn(
        "prediction",
        F.when(F.col("prediction").between(0, 3), F.col("prediction")).otherwise(
            F.raise_error(F.concat(F.lit("prediction outside the classes: "), F.col("prediction").cast("string")))
        ),
    )
    return (
        checked.join(_names(spark, tables_dir, "y", "true_name"), "y", "left")
        .join(_names(spark, tables_dir, "prediction", "predicted_name"), "prediction", "left")
        .select("run_id", "article_id", "true_name", "predicted_name",
                (F.col("prediction") == F.col("y")).alias("correct"))
    )


def filter_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return err_ops.filter_errors(evaluated(spark, tables_dir)).select("run_id", "article_id", "y", "prediction")


def sample_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    errs = err_ops.filter_errors(evaluated(spark, tables_dir))
    return err_ops.sample_errors(errs, 10).select("run_id", "article_id", "y", "prediction")


def first_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    errs = err_ops.filter_errors(evaluated(spark, tables_dir))
    return err_ops.first_errors(errs, 10).select("run_id", "article_id", "y", "prediction")


def confident_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    errs = err_ops.filter_errors(evaluated(spark, tables_dir, with_logits=True))
    return err_ops.confident_errors(errs, 20)


def _articles_of(spark: SparkSession, tables_dir: str, sample: DataFrame) -> DataFrame:
    """The distinct articles that a written sample names; no other text is shuffled."""
    articles = read_articles(spark, tables_dir).select("article_id", "description")
    return distinct_articles(join_checked(articles, sample.select("article_id").distinct(), "article_id", "left_semi"))


def error_examples_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    errs = err_ops.filter_errors(evaluated(spark, tables_dir))
    picked = write_and_reload(err_ops.examples_per_cell(errs, 3), scratch_path(spark, "examples"))
    return picked.join(_articles_of(spark, tables_dir, picked), "article_id").select("run_id", "y", "prediction", "article_id", "description")


def error_report(spark: SparkSession, tables_dir: str, n_samples: int | None = 10) -> DataFrame:
    errs = err_ops.filter_errors(evaluated(spark, tables_dir))
    sampled = write_and_reload(err_ops.sample_errors(errs, n_samples), scratch_path(spark, "sampled_errors"))
    return err_ops.error_report(sampled, _articles_of(spark, tables_dir, sampled), read_class_names(spark, tables_dir))


def hardest_articles(spark: SparkSession, tables_dir: str, min_runs: int = 2) -> DataFrame:
    """Test articles that several runs get wrong: (article_id, y, n_runs, n_wrong,
    wrong_share, top_wrong_prediction). Articles every model misses are the first place
    to look for label noise."""
    ev = evaluated(spark, tables_dir)
    wrong = (F.col("y") != F.col("prediction")).cast("long")
    per_article = ev.groupBy("article_id", "y").agg(
        F.count(F.lit(1)).alias("n_runs"), F.sum(wrong).alias("n_wrong")
    )
    votes = ev.where(F.col("y") != F.col("prediction")).groupBy("article_id", "prediction").agg(
        F.count(F.lit(1)).alias("_v")
    )
    top = votes.groupBy("article_id").agg(
        F.max_by("prediction", F.struct(F.col("_v"), -F.col("prediction"))).alias("top_wrong_prediction")
    )
    return (
        per_article.where((F.col("n_wrong") >= min_runs))
        .join(top, "article_id", "left")
        .withColumn("wrong_share", (F.col("n_wrong") / F.col("n_runs")).cast("double"))
        .select("article_id", "y", "n_runs", "n_wrong", "wrong_share", "top_wrong_prediction")
    )
