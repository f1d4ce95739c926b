"""Named jobs that write result files and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glossa.operators import history as hist
from glossa.plans import evaluation as ev_plans
from glossa.session import read_table, scratch_path
from glossa.sources import sinks


def write_metrics_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    metrics = ev_plans.evaluate_frame(spark, tables_dir).select("run_id", "accuracy", "macro_f1", "confusion_matrix")
    path = scratch_path(spark, "metrics_json")
    sinks.write_json_records(metrics.repartition("run_id"), path)
    return sinks.read_json_records(spark, path, sinks.METRICS_SCHEMA)


def write_history_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_table(spark, tables_dir, "loss_log")
    patience = read_table(spark, tables_dir, "runs").select("run_id", "patience")
    epochs = hist.resolved_epochs(log)
    records = sinks.history_records(epochs, hist.early_stopping(epochs, patience))
    path = scratch_path(spark, "history_json")
    sinks.write_json_records(records.repartition("run_id"), path)
    return sinks.read_json_records(spark, path, sinks.HISTORY_SCHEMA)


def write_errors_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = ev_plans.error_report(spark, tables_dir)
    path = scratch_path(spark, "errors_csv")
    sinks.write_report_csv(report, path)
    runs = ev_plans.evaluated(spark, tables_dir).select("run_id").distinct()
    empty = runs.join(report.select("run_id").distinct(), "run_id", "left_anti").collect()
    for row in empty:
        sinks.write_empty_report(spark, f"{path}/run_id={row['run_id']}")
    return sinks.read_report_csv(spark, path).select(
        "run_id", "pos", "true_label", "predicted_label", "row_index", "description"
    )


def best_model_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning run's error report, written as best_model_<MODEL>_misclassified.csv."""
    best = ev_plans.best_model(spark, tables_dir).first()
    if best is None:
        return spark.createDataFrame([], sinks.REPORT_SCHEMA)
    report = ev_plans.error_report(spark, tables_dir).where(F.col("run_id") == best["run_id"])
    model = (best["model"] or "run").upper()
    path = f"{scratch_path(spark, 'best_model_errors')}/best_model_{model}_misclassified.csv"
    sinks.write_single_report(report, path)
    return sinks.read_report_csv(spark, path, with_run=False)
