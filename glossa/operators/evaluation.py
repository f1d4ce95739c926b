"""Predictions, metrics and breakdowns over (run_id, article_id, y, prediction) rows.

Every metric derives from one small count table per run, (run_id, y, prediction, n),
which Spark builds with a map-side partial aggregate; dense grids, F1 and matrices are
then computed over at most runs x K^2 rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glossa.functions.scoring import predicted_class
from glossa.sources.corpus import labelled_articles

SCORE_KEY = ["run_id", "article_id"]


def predictions(scores: DataFrame) -> DataFrame:
    """(run_id, article_id, prediction, logits) with repeats once and unusable rows out."""
    pred = predicted_class("label_pred", "logits")
    return (
        scores.select("run_id", "article_id", "logits", pred.alias("prediction"))
        .where(F.col("prediction").isNotNull())
    )


def evaluated_rows(scores: DataFrame, articles: DataFrame, extra: list[str] | None = None,
                   with_logits: bool = False) -> DataFrame:
    """(run_id, article_id, y, prediction[, logits][, extra...]) per scored labelled article.

    The join is on article_id and de-duplication by (run_id, article_id) runs after it, on
    the join's own partitioning, so the score table is shuffled once.
    """
    extra = extra or []
    labelled = labelled_articles(articles).select("article_id", "y", *extra)
    preds = predictions(scores)
    cols = ["run_id", "article_id", "y", "prediction"] + (["logits"] if with_logits else []) + extra
    return preds.join(labelled, "article_id").select(*cols).dropDuplicates(SCORE_KEY)


def confusion_counts(ev: DataFrame) -> DataFrame:
    """(run_id, y, prediction, n) for the pairs that occur."""
    return ev.groupBy("run_id", "y", "prediction").agg(F.count(F.lit(1)).alias("n"))


def run_classes(counts: DataFrame) -> DataFrame:
    """(run_id, classes): the sorted union of a run's true and predicted classes."""
    return counts.groupBy("run_id").agg(
        F.array_sort(F.array_union(F.collect_set("y"), F.collect_set("prediction"))).alias("classes")
    )


def dense_confusion(counts: DataFrame) -> DataFrame:
    """(run_id, y, prediction, n) over every ordered pair of a run's classes, zeros kept."""
    classes = run_classes(counts)
    grid = classes.select("run_id", F.explode("classes").alias("y"), "classes").select(
        "run_id", "y", F.explode("classes").alias("prediction")
    )
    return grid.join(counts, ["run_id", "y", "prediction"], "left").select(
        "run_id", "y", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def class_scores(counts: DataFrame) -> DataFrame:
    """(run_id, c, support, n_pred, tp, precision, recall, f1) per class of each run."""
    dense = dense_confusion(counts)
    support = dense.groupBy("run_id", F.col("y").alias("c")).agg(F.sum("n").alias("support"))
    n_pred = dense.groupBy("run_id", F.col("prediction").alias("c")).agg(F.sum("n").alias("n_pred"))
    tp = dense.where(F.col("y") == F.col("prediction")).select("run_id", F.col("y").alias("c"), F.col("n").alias("tp"))
    s = support.join(n_pred, ["run_id", "c"]).join(tp, ["run_id", "c"])
    return s.select(
        "run_id", "c",
        F.col("support").cast("long"), F.col("n_pred").cast("long"), F.col("tp").cast("long"),
        F.try_divide(F.col("tp"), F.col("n_pred")).cast("double").alias("precision"),
        F.try_divide(F.col("tp"), F.col("support")).cast("double").alias("recall"),
        F.coalesce(F.try_divide(2 * F.col("tp"), F.col("support") + F.col("n_pred")), F.lit(0.0))
        .cast("double").alias("f1"),
    )


def accuracy(ev: DataFrame) -> DataFrame:
    """(run_id, n, n_correct, accuracy)."""
    correct = (F.col("y") == F.col("prediction")).cast("long")
    return ev.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(correct).alias("n_correct")
    ).withColumn("accuracy", (F.col("n_correct") / F.col("n")).cast("double"))


def macro_f1(counts: DataFrame) -> DataFrame:
    """(run_id, n_classes, macro_f1): the unweighted mean of per-class F1."""
    return class_scores(counts).groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_classes"), F.avg("f1").alias("macro_f1")
    )


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """(run_id, confusion_matrix array<array<bigint>>): outer index true, inner predicted."""
    dense = dense_confusion(counts)
    rows = dense.groupBy("run_id", "y").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("prediction", "n"))), lambda x: x["n"]).alias("row")
    )
    return rows.groupBy("run_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("y", "row"))), lambda x: x["row"]).alias("confusion_matrix")
    )


def evaluate(ev: DataFrame) -> DataFrame:
    """(run_id, accuracy, macro_f1, confusion_matrix) from one shared count table."""
    counts = confusion_counts(ev)
    acc = counts.groupBy("run_id").agg(
        (F.sum(F.when(F.col("y") == F.col("prediction"), F.col("n")).otherwise(0)) / F.sum("n"))
        .cast("double").alias("accuracy")
    )
    return acc.join(macro_f1(counts).drop("n_classes"), "run_id").join(confusion_matrix(counts), "run_id")


def best_run(f1: DataFrame) -> DataFrame:
    """The run with the largest macro_f1; on an exact tie the larger run_id wins."""
    return f1.orderBy(F.desc("macro_f1"), F.desc("run_id")).limit(1)


def accuracy_by(ev: DataFrame, group: list[str]) -> DataFrame:
    """(run_id, group..., n, n_correct, accuracy) for any breakdown column."""
    correct = (F.col("y") == F.col("prediction")).cast("long")
    return ev.groupBy("run_id", *group).agg(
        F.count(F.lit(1)).alias("n"), F.sum(correct).alias("n_correct")
    ).withColumn("accuracy", (F.col("n_correct") / F.col("n")).cast("double"))


def length_bucket(n_tokens) -> F.Column:
    n = F.col(n_tokens) if isinstance(n_tokens, str) else n_tokens
    return (
        F.when(n == 0, "0").when(n <= 16, "1-16").when(n <= 32, "17-32").when(n <= 64, "33-64")
        .when(n <= 128, "65-128").otherwise("129+")
    )


def top_confusions(counts: DataFrame, k: int = 3) -> DataFrame:
    """(run_id, rank, y, prediction, n): the k most frequent mistakes of each run."""
    w = Window.partitionBy("run_id").orderBy(F.desc("n"), F.asc("y"), F.asc("prediction"))
    return (
        counts.where(F.col("y") != F.col("prediction"))
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
    )


def calibration_bins(ev_logits: DataFrame, bins: int = 10) -> DataFrame:
    """(run_id, bin, n, mean_confidence, accuracy) of the largest softmax probability."""
    from glossa.functions.scoring import max_softmax

    conf = max_softmax("logits")
    rows = ev_logits.where(F.col("logits").isNotNull()).withColumn("confidence", conf)
    rows = rows.withColumn("bin", F.least(F.lit(bins - 1), F.floor(F.col("confidence") * bins)).cast("int"))
    correct = (F.col("y") == F.col("prediction")).cast("double")
    return rows.groupBy("run_id", "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg(correct).alias("accuracy"),
    )


def mean_cross_entropy(scores: DataFrame, articles: DataFrame) -> DataFrame:
    """(run_id, n, loss): mean row cross-entropy over scored labelled articles with logits."""
    from glossa.functions.scoring import cross_entropy

    labelled = labelled_articles(articles).select("article_id", "y")
    rows = (
        scores.where(F.col("logits").isNotNull()).select("run_id", "article_id", "logits")
        .join(labelled, "article_id").dropDuplicates(SCORE_KEY)
    )
    return rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(cross_entropy("logits", "y")).alias("loss")
    )


_AGREEMENT_SCHEMA = (
    "run_a long, run_b long, n_shared long, n_both_right long, n_a_only long, "
    "n_b_only long, n_both_wrong long, n_same_prediction long"
)


def _gram_blocks(num_classes: int):
    """Per task: pairwise agreement counts as Gram matrices of per-article indicators.

    Rows arrive sorted by article_id; an article whose rows straddle two Arrow batches is
    carried over, so each article's runs are seen together. Emits one row per run pair
    with its partial counts, never one row per article pair.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[str, np.ndarray] = {}
        runs_index: dict[int, int] = {}
        carry = None

        def grow(n: int) -> None:
            for name, m in list(acc.items()):
                if m.shape[0] < n:
                    bigger = np.zeros((n, n), dtype=np.int64)
                    bigger[: m.shape[0], : m.shape[1]] = m
                    acc[name] = bigger

        def absorb(part: pd.DataFrame) -> None:
            if part.empty:
                return
            for r in pd.unique(part["run_id"]):
                if int(r) not in runs_index:
                    runs_index[int(r)] = len(runs_index)
            n_runs = len(runs_index)
            if not acc:
                for name in ("shared", "rr", "rw", "ww", "same"):
                    acc[name] = np.zeros((n_runs, n_runs), dtype=np.int64)
            grow(n_runs)
            art_codes, arts = pd.factorize(part["article_id"])
            cols = part["run_id"].map(runs_index).to_numpy()
            n_art = len(arts)
            ev = np.zeros((n_art, n_runs), dtype=np.float64)
            ok = np.zeros((n_art, n_runs), dtype=np.float64)
            ev[art_codes, cols] = 1.0
            ok[art_codes, cols] = (part["y"].to_numpy() == part["prediction"].to_numpy()).astype(np.float64)
            wrong = ev - ok
            acc["shared"] += np.rint(ev.T @ ev).astype(np.int64)
            acc["rr"] += np.rint(ok.T @ ok).astype(np.int64)
            acc["rw"] += np.rint(ok.T @ wrong).astype(np.int64)
            acc["ww"] += np.rint(wrong.T @ wrong).astype(np.int64)
            preds = part["prediction"].to_numpy()
            for c in np.unique(preds):
                pc = np.zeros((n_art, n_runs), dtype=np.float64)
                sel = preds == c
                pc[art_codes[sel], cols[sel]] = 1.0
                acc["same"] += np.rint(pc.T @ pc).astype(np.int64)

        for batch in batches:
            if carry is not None:
                batch = pd.concat([carry, batch], ignore_index=True)
            if batch.empty:
                carry = None
                continue
            last = batch["article_id"].iloc[-1]
            tail = batch["article_id"] == last
            carry = batch[tail]
            absorb(batch[~tail])
        if carry is not None:
            absorb(carry)
        if not acc:
            return
        ids = np.array(sorted(runs_index, key=runs_index.get))
        order = np.argsort(ids)
        ids = ids[order]
        m = {k: v[np.ix_(order, order)] for k, v in acc.items()}
        a, b = np.triu_indices(len(ids), k=1)
        out = pd.DataFrame({
            "run_a": ids[a], "run_b": ids[b],
            "n_shared": m["shared"][a, b], "n_both_right": m["rr"][a, b],
            "n_a_only": m["rw"][a, b], "n_b_only": m["rw"][b, a],
            "n_both_wrong": m["ww"][a, b], "n_same_prediction": m["same"][a, b],
        })
        yield out[out["n_shared"] > 0]

    return run


def model_agreement(ev: DataFrame, num_classes: int = 4) -> DataFrame:
    """Per pair of runs: shared articles, both right, only a right, only b right, both wrong
    and equal predictions. Each task multiplies indicator matrices of its articles; Spark
    sums the per-task counts by pair."""
    rows = ev.select("run_id", "article_id", "y", "prediction")
    rows = rows.repartition("article_id").sortWithinPartitions("article_id")
    partial = rows.mapInPandas(_gram_blocks(num_classes), _AGREEMENT_SCHEMA)
    return partial.groupBy("run_a", "run_b").agg(
        *[F.sum(c).cast("long").alias(c) for c in
          ["n_shared", "n_both_right", "n_a_only", "n_b_only", "n_both_wrong", "n_same_prediction"]]
    ).where(F.col("n_shared") > 0)


def auc(scored: DataFrame, buckets: int = 4096) -> DataFrame:
    """(n_negative, n_positive, auc) for rows (score from 0 to 1, positive): the share of pairs in which the
    positive row has the higher score, equal scores counting half; null without pairs.

    Rows are counted by distinct score. How many negative rows lie below a score comes from counts of score ranges and
    an order within each range, so scores are never sorted as a whole.
    """
    bucket = F.floor(F.col("score") * buckets)
    is_positive = F.col("positive").cast("long")
    by_score = scored.groupBy(bucket.alias("bucket"), "score").agg(F.sum(is_positive).alias("p"), F.sum(1 - is_positive).alias("n"))
    ranges = by_score.groupBy("bucket").agg(F.sum("n").alias("held"))  # a row for each range
    ranges = ranges.select("bucket", (F.sum("held").over(Window.orderBy("bucket")) - F.col("held")).alias("before"))
    below = F.col("before") + F.sum("n").over(Window.partitionBy("bucket").orderBy("score")) - F.col("n")
    won = by_score.join(F.broadcast(ranges), "bucket").select("n", "p", (F.col("p") * (below + F.col("n") / 2)).alias("won"))
    total = won.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "p", "won")])
    return total.select(F.col("n").alias("n_negative"), F.col("p").alias("n_positive"),
                        F.try_divide(F.col("won"), F.col("n") * F.col("p")).cast("double").alias("auc"))
