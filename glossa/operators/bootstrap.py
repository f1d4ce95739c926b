"""How far a metric could move by chance: redraws of the test articles, shared by all runs.

Articles on which all runs did the same are alike to every metric, so they are counted first and redrawn
together: the number of draws of n such articles is one Poisson number with mean n. Each task adds its
draws up to one small table for each run, so no row ever stands for an article and a redraw.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REDRAWS = 2000

_CELL = "run_id long, y int, prediction int, draws array<long>"


def _draws(redraws: int, seed: int):
    """Draws of each task's articles in each redraw, summed by run, class and prediction."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple, np.ndarray] = {}
        for batch in batches:
            # A row has a cell for each run, so cells stay in flat arrays until their row's turn comes.
            columns = [c.to_numpy(zero_copy_only=False) for c in batch["cells"].flatten().flatten()]
            ends = np.cumsum(batch["cells"].value_lengths().to_numpy(zero_copy_only=False)).tolist()
            for n, key, start, end in zip(batch["n"].to_pylist(), batch["key"].to_pylist(), [0, *ends], ends):
                drawn = np.random.default_rng([seed, int(key) & 0xFFFFFFFFFFFFFFFF]).poisson(n, redraws)
                for at in zip(*(c[start:end].tolist() for c in columns)):
                    total[at] = total[at] + drawn if at in total else drawn
        if total:
            run_id, y, prediction = zip(*total)
            yield pa.RecordBatch.from_arrays([pa.array(run_id, pa.int64()), pa.array(y, pa.int32()), pa.array(prediction, pa.int32()),
                                              pa.array(list(total.values()), pa.list_(pa.int64()))], names=["run_id", "y", "prediction", "draws"])

    return run


def _summed(cell: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"run_id": cell["run_id"][:1], "y": cell["y"][:1], "prediction": cell["prediction"][:1], "draws": [np.sum(cell["draws"].tolist(), axis=0)]})


def _f1_by_redraw(cells: pd.DataFrame) -> pd.DataFrame:
    """Macro-F1 of one run in each redraw, over the classes that its drawn rows have; none for a redraw without rows."""
    draws = np.array(cells["draws"].tolist())
    y, prediction = cells["y"].to_numpy(), cells["prediction"].to_numpy()
    total, classes = np.zeros(draws.shape[1]), np.zeros(draws.shape[1])
    for c in np.union1d(y, prediction):
        held = draws[y == c].sum(0) + draws[prediction == c].sum(0)
        total += 2 * draws[(y == c) & (prediction == c)].sum(0) / np.maximum(held, 1)
        classes += held > 0
    drawn = np.flatnonzero(classes)
    return pd.DataFrame({"run_id": cells["run_id"].iloc[0], "redraw": drawn, "f1": total[drawn] / classes[drawn]})


def redrawn_macro_f1(ev: DataFrame, redraws: int = REDRAWS, seed: int = 1337) -> DataFrame:
    """(run_id, redraw, f1) for evaluated rows (run_id, article_id, y, prediction)."""
    cells = F.array_sort(F.collect_list(F.struct("run_id", "y", "prediction")))  # a row for each run at most
    alike = ev.groupBy("article_id").agg(cells.alias("cells")).groupBy("cells").agg(F.count("cells").alias("n"))
    tables = alike.select("n", F.xxhash64("cells").alias("key"), "cells").mapInArrow(_draws(redraws, seed), _CELL)
    return tables.groupBy("run_id", "y", "prediction").applyInPandas(_summed, _CELL).groupBy("run_id").applyInPandas(
        _f1_by_redraw, "run_id long, redraw int, f1 double")


def winner_confidence(f1: DataFrame) -> DataFrame:
    """(run_id, low, high, p_best) from written redraws: the middle 95% of each run and how often it leads; the larger run_id on a tie."""
    held = f1.agg(F.countDistinct("redraw")).first()[0]
    best = f1.groupBy("redraw").agg(F.max(F.struct("f1", "run_id")).alias("top")).groupBy(F.col("top.run_id").alias("run_id")).agg(
        (F.count("top") / held).alias("p_best"))
    low, high = (F.percentile("f1", F.lit(q)).alias(name) for q, name in ((0.025, "low"), (0.975, "high")))
    return f1.groupBy("run_id").agg(low, high).join(best, "run_id", "left").fillna(0.0, ["p_best"])
