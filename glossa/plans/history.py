"""Named jobs over training logs and run settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glossa.operators import evaluation as ev_ops
from glossa.operators import history as hist
from glossa.plans.evaluation import evaluated
from glossa.session import read_table


def _log(spark, tables_dir):
    return read_table(spark, tables_dir, "loss_log")


def _runs(spark, tables_dir):
    return read_table(spark, tables_dir, "runs")


def _patience(spark, tables_dir):
    return _runs(spark, tables_dir).select("run_id", "patience")


def epoch_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.resolved_epochs(_log(spark, tables_dir)).select(
        "run_id", "epoch", "attempt", "n_batches", "train_loss"
    )


def early_stopping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.early_stopping(hist.resolved_epochs(_log(spark, tables_dir)), _patience(spark, tables_dir))


def learning_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    curves = hist.learning_curves(hist.resolved_epochs(_log(spark, tables_dir)), _patience(spark, tables_dir))
    models = _runs(spark, tables_dir).select("run_id", F.lower("model").alias("model"))
    return curves.join(models, "run_id", "left").select(
        "run_id", "model", "epoch", "train_loss", "dev_loss", "is_best", "is_stop"
    )


def resume_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.resume_points(_log(spark, tables_dir), _runs(spark, tables_dir))


def training_log_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.audit(_log(spark, tables_dir))


def validate_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.validate_runs(_runs(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = _runs(spark, tables_dir)
    log = _log(spark, tables_dir)
    attempts = log.groupBy("run_id").agg(F.countDistinct("attempt").cast("int").alias("n_attempts"))
    stops = hist.early_stopping(hist.resolved_epochs(log), runs.select("run_id", "patience"))
    ev = evaluated(spark, tables_dir)
    acc = ev_ops.accuracy(ev).select("run_id", "accuracy")
    f1 = ev_ops.macro_f1(ev_ops.confusion_counts(ev)).select("run_id", "macro_f1")
    return (
        runs.select("run_id", F.lower("model").alias("model"), F.col("finished_at").isNotNull().alias("finished"))
        .join(attempts, "run_id", "left")
        .join(stops.select("run_id", "best_epoch", "stopped_epoch"), "run_id", "left")
        .join(acc, "run_id", "left")
        .join(f1, "run_id", "left")
        .select("run_id", "model", "finished", F.coalesce("n_attempts", F.lit(0)).cast("int").alias("n_attempts"),
                "best_epoch", "stopped_epoch", "accuracy", "macro_f1")
    )


def overfitting_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and resolved epoch: train and dev loss, their gap (dev - train), the change
    of the gap since the previous epoch, and whether the dev loss rose while the train loss
    fell, the usual sign that a run has begun to overfit."""
    from pyspark.sql import Window

    epochs = hist.resolved_epochs(_log(spark, tables_dir))
    w = Window.partitionBy("run_id").orderBy("epoch")
    gap = F.col("dev_loss") - F.col("train_loss")
    return (
        epochs.withColumn("gap", gap)
        .withColumn("gap_change", F.col("gap") - F.lag("gap").over(w))
        .withColumn(
            "diverging",
            F.coalesce(
                (F.col("dev_loss") > F.lag("dev_loss").over(w)) & (F.col("train_loss") < F.lag("train_loss").over(w)),
                F.lit(False),
            ),
        )
        .select("run_id", "epoch", "train_loss", "dev_loss", "gap", "gap_change", "diverging")
    )
