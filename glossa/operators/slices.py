"""Groups of rows in which a run errs more often than chance explains."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import lgamma

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

LEAST_ROWS = 20


def _log_choose(n: np.ndarray, k: np.ndarray) -> np.ndarray:
    return np.array([lgamma(a + 1) - lgamma(b + 1) - lgamma(a - b + 1) for a, b in zip(n.tolist(), k.tolist())])


def tail_probability(n: np.ndarray, k: np.ndarray, total: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """The chance of k errors or more among n rows drawn without replacement from `total` rows with `errors` errors.

    The shorter tail is summed term by term, each from the one before, until terms no longer count.
    """
    n, k, total, errors = (np.asarray(x, np.float64) for x in (n, k, total, errors))
    upper = k > n * errors / total
    low, high = np.maximum(0, n + errors - total), np.minimum(n, errors)
    x = np.where(upper, k, k - 1)
    live = np.where(upper, x <= high, x >= low)
    term, out = np.zeros(len(n)), np.zeros(len(n))
    a = np.flatnonzero(live)
    term[a] = np.exp(_log_choose(errors[a], x[a]) + _log_choose(total[a] - errors[a], n[a] - x[a]) - _log_choose(total[a], n[a]))
    while len(a):
        out[a] += term[a]
        up, at = upper[a], x[a]
        more = (errors[a] - at) * (n[a] - at), (at + 1) * (total[a] - errors[a] - n[a] + at + 1)
        less = at * (total[a] - errors[a] - n[a] + at), (errors[a] - at + 1) * (n[a] - at + 1)
        term[a] *= np.where(up, more[0], less[0]) / np.where(up, more[1], less[1])
        x[a] += np.where(up, 1, -1)
        a = a[(term[a] > 1e-17 * out[a]) & (x[a] >= low[a]) & (x[a] <= high[a])]
    return np.clip(np.where(upper, out, 1 - out), 0, 1)


def _p_values(frames: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
    for columns in frames:
        yield pd.Series(tail_probability(*columns))


def weak_slices(ev: DataFrame, traits: list[str], least_rows: int = LEAST_ROWS) -> DataFrame:
    """(run_id, traits..., n, n_errors, p_value, q_value) for every combination of trait values with enough rows.

    Traits that a slice doesn't fix are null; a row without a value for a trait is in no slice that fixes it. q_value is the share of false
    alarms among the slices of the run that are at least as unlikely (Benjamini and Hochberg). Rows are counted once by all
    traits; larger slices are sums of these counts.
    """
    wrong = F.count_if(F.col("y") != F.col("prediction"))
    cells = ev.groupBy("run_id", *traits).agg(F.count("y").alias("n"), wrong.alias("n_errors"))
    subsets = [c for size in range(1, len(traits) + 1) for c in combinations(traits, size)]
    kept = F.array(*[F.when(~F.greatest(*[F.col(t).isNull() for t in c], F.lit(False)), F.struct(
        *[(F.col(t) if t in c else F.lit(None)).alias(t) for t in traits], F.lit(i).alias("fixed"))) for i, c in enumerate(subsets)])
    spread = cells.select("run_id", "n", "n_errors", F.explode(F.array_compact(kept)).alias("s")).select("run_id", "s.*", "n", "n_errors")
    slices = spread.groupBy("run_id", "fixed", *traits).agg(F.sum("n").alias("n"), F.sum("n_errors").alias("n_errors")).where(F.col("n") >= least_rows)
    runs = cells.groupBy("run_id").agg(F.sum("n").alias("total"), F.sum("n_errors").alias("errors"))
    p_value = F.pandas_udf(_p_values, DoubleType())("n", "n_errors", "total", "errors")
    judged = slices.join(F.broadcast(runs), "run_id").withColumn("p_value", p_value)
    by_p = Window.partitionBy("run_id").orderBy("p_value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    at_least = Window.partitionBy("run_id").orderBy("p_value").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = judged.withColumn("rate", F.col("p_value") * F.count("n").over(Window.partitionBy("run_id")) / F.count("n").over(by_p))
    return ranked.select("run_id", *traits, "n", "n_errors", "p_value", F.min("rate").over(at_least).alias("q_value"))
