"""Structured Streaming jobs that keep corpus and evaluation tables current.

Every job reads a stream, keeps its state (seen keys, running counts, per-run epoch
losses) in the checkpointed state store, and hands each micro-batch to a writer that
overwrites the folder of that batch id only. A batch replayed after a failure therefore
rewrites the same files, so restarts neither lose nor double rows. Aggregating jobs write
the keys they updated; the current table is the latest row per key over all batches.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from glossa.functions.scoring import predicted_class
from glossa.functions.text import clean_text, tokenize
from glossa.operators.history import DEFAULT_PATIENCE
from glossa.session import read_if_written
from glossa.sources import feed as feed_src

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large state (every seen article id) in RocksDB rather than executor heap,
    unless the session already chose a provider."""
    current = spark.conf.get("spark.sql.streaming.stateStore.providerClass", _DEFAULT_PROVIDER)
    if current == _DEFAULT_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def batch_writer(path: str):
    """foreachBatch function writing batch `b` to `<path>/batch_id=<b>`, replacing it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _start(stream: DataFrame, writer, checkpoint: str, output_mode: str = "update",
           available_now: bool = True) -> StreamingQuery:
    w = stream.writeStream.outputMode(output_mode).foreachBatch(writer).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def latest_per_key(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The current table of an update log: per key, the row of the latest batch."""
    rows = read_if_written(spark, path)
    if rows is None:
        return spark.createDataFrame([], schema)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*cols)


def appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    rows = read_if_written(spark, path)
    if rows is None:
        return spark.createDataFrame([], schema)
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    return rows.select(*cols)


# ---------------------------------------------------------------- token counts

TOKEN_COUNTS_SCHEMA = "token string, n long, n_docs long"


def start_token_counts(articles: DataFrame, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Running (token, n, n_docs) over distinct articles of an article stream.

    n_docs counts each token once per article: the sorted token array is exploded and a
    token counts as new where it differs from its predecessor, so one aggregation suffices.
    """
    use_rocksdb_state(articles.sparkSession)
    docs = articles.dropDuplicates(["article_id"]).select(
        "article_id", F.array_sort(tokenize(clean_text("description"))).alias("_s")
    )
    exploded = docs.select("_s", F.posexplode("_s").alias("_p", "token"))
    first = (F.col("_p") == 0) | (F.col("token") != F.get(F.col("_s"), F.col("_p") - 1))
    counts = exploded.groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.sum(first.cast("long")).alias("n_docs")
    )
    return _start(counts, batch_writer(out), checkpoint, **kw)


def read_token_counts(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, ["token"], TOKEN_COUNTS_SCHEMA)


# ---------------------------------------------------------------- daily article counts

DAILY_SCHEMA = "source string, day date, n long, n_late long"
LATE_AFTER = "7 days"


def start_daily_articles(articles: DataFrame, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Running (source, day, n, n_late) per publication day, late rows included: no
    watermark drops them, and each article counts once."""
    use_rocksdb_state(articles.sparkSession)
    rows = articles.dropDuplicates(["article_id"]).where(F.col("published_at").isNotNull())
    late = F.col("ingested_at") > F.col("published_at") + F.expr(f"INTERVAL {LATE_AFTER}")
    counts = rows.groupBy("source", F.to_date("published_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(late.cast("long")).alias("n_late")
    )
    return _start(counts, batch_writer(out), checkpoint, **kw)


def read_daily_articles(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, ["source", "day"], DAILY_SCHEMA)


# ---------------------------------------------------------------- evaluation metrics

EVAL_SCHEMA = "run_id long, n long, n_correct long, accuracy double"


def start_eval_metrics(scores: DataFrame, labelled: DataFrame, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Running (run_id, n, n_correct, accuracy) over a score stream joined to the static
    labelled articles (article_id, y); a (run_id, article_id) counts once."""
    use_rocksdb_state(scores.sparkSession)
    pred = predicted_class("label_pred", "logits")
    rows = (
        scores.select("run_id", "article_id", pred.alias("prediction"))
        .where(F.col("prediction").isNotNull())
        .join(labelled.select("article_id", "y"), "article_id")
        .dropDuplicates(["run_id", "article_id"])
    )
    correct = (F.col("prediction") == F.col("y")).cast("long")
    agg = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.sum(correct).alias("n_correct"))
    agg = agg.withColumn("accuracy", (F.col("n_correct") / F.col("n")).cast("double"))
    return _start(agg, batch_writer(out), checkpoint, **kw)


def read_eval_metrics(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, ["run_id"], EVAL_SCHEMA)


# ---------------------------------------------------------------- early-stop monitor

MONITOR_SCHEMA = "run_id long, patience int, best_epoch int, best_dev_loss double, stopped_epoch int"
_MONITOR_STATE = "epochs string"


def _walk(epochs: dict[int, tuple[int, float]], patience: int) -> tuple[int | None, float | None, int | None]:
    """(best_epoch, best_dev_loss, stopped_epoch) of the early-stopping rule."""
    best_e, best_l, counter = None, None, 0
    for e in sorted(epochs):
        loss = epochs[e][1]
        if best_l is None or loss < best_l:
            best_e, best_l, counter = e, loss, 0
        else:
            counter += 1
            if counter >= patience:
                return best_e, best_l, e
    return best_e, best_l, None


def _monitor(key, pdfs, state):
    (run_id,) = key
    epochs: dict[int, tuple[int, float]] = {}
    patience = DEFAULT_PATIENCE
    if state.exists:
        saved = json.loads(state.get[0])
        epochs = {int(e): (int(a), float(v)) for e, (a, v) in saved["epochs"].items()}
        patience = int(saved["patience"])
    for pdf in pdfs:
        if pdf["patience"].notna().any():
            patience = int(pdf["patience"].dropna().iloc[0])
        for e, a, v in zip(pdf["epoch"], pdf["attempt"], pdf["loss"]):
            e, a = int(e), int(a)
            if e not in epochs or a >= epochs[e][0]:
                epochs[e] = (a, float(v))
    state.update((json.dumps({"patience": patience, "epochs": {str(e): list(v) for e, v in epochs.items()}}),))
    best_e, best_l, stop = _walk(epochs, patience)
    yield pd.DataFrame({
        "run_id": [run_id], "patience": [patience], "best_epoch": [best_e],
        "best_dev_loss": [best_l], "stopped_epoch": [stop],
    }).astype({"best_epoch": "Int32", "stopped_epoch": "Int32", "patience": "int32"})


def start_early_stop_monitor(log: DataFrame, runs: DataFrame, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Per run, the best epoch and the epoch patience ran out, kept current as log lines
    stream in. State per run holds one (attempt, dev loss) per epoch, so it stays bounded
    by the epoch count; a later attempt replaces an earlier one."""
    use_rocksdb_state(log.sparkSession)
    dev = log.where(F.col("phase") == "dev").select("run_id", "attempt", "epoch", "loss")
    dev = dev.join(runs.select("run_id", "patience"), "run_id", "left")
    out_rows = dev.groupBy("run_id").applyInPandasWithState(
        _monitor, MONITOR_SCHEMA, _MONITOR_STATE, "update", GroupStateTimeout.NoTimeout
    )
    return _start(out_rows, batch_writer(out), checkpoint, **kw)


def read_early_stop_monitor(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, ["run_id"], MONITOR_SCHEMA)


# ---------------------------------------------------------------- feed ingestion

FEED_SCHEMA = "file_name string, line_no long, split string, label int, y int, title string, description string"
QUARANTINE_SCHEMA = "file_name string, line_no long, split string, reason string"


def feed_batch_writer(corpus_path: str, quarantine_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = feed_src.parse_lines(batch).drop("_v").persist()
        feed_src.corpus_rows(parsed).write.mode("overwrite").parquet(f"{corpus_path}/batch_id={batch_id}")
        feed_src.quarantine_rows(parsed).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        parsed.unpersist()

    return write


def start_feed_ingest(lines: DataFrame, corpus_path: str, quarantine_path: str, checkpoint: str,
                      **kw) -> StreamingQuery:
    """Append parsed feed lines to the corpus table and bad lines to the quarantine table.

    (file_name, line_no) is de-duplicated in the state store, so a re-landed file or a
    line delivered again after a restart is written once.
    """
    use_rocksdb_state(lines.sparkSession)
    feed_src.allow_duplicate_json_keys(lines.sparkSession)
    fresh = lines.dropDuplicates(feed_src.LINE_KEY)
    return _start(fresh, feed_batch_writer(corpus_path, quarantine_path), checkpoint, output_mode="append", **kw)


def read_feed_corpus(spark: SparkSession, corpus_path: str) -> DataFrame:
    return appended(spark, corpus_path, FEED_SCHEMA)


def read_feed_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return appended(spark, quarantine_path, QUARANTINE_SCHEMA)
