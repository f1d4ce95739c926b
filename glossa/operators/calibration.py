"""Stated confidence turned into how often a run is right at that confidence.

Confidences are rounded to six decimals, so a run has less than a million different ones however many rows it scored.
Rows are counted by them first; the fit and its values are worked out on these counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CURVE = "run_id long, confidence double, calibrated double"


def isotonic(right: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The never falling values with the smallest squared error from right / n, weighted by n (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for r, k in zip(right.tolist(), n.tolist()):
        blocks.append([r, k, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            r, k, size = blocks.pop()
            blocks[-1] = [blocks[-1][0] + r, blocks[-1][1] + k, blocks[-1][2] + size]
    return np.repeat([r / k for r, k, _ in blocks], [size for *_, size in blocks])


def _curve(counts: pd.DataFrame) -> pd.DataFrame:
    """The fitted function of one run at each of its confidences: straight lines between those of fitting rows."""
    counts = counts.sort_values("confidence")
    fit = counts[counts["n"] > 0]
    at = counts["confidence"].to_numpy()
    values = np.interp(at, fit["confidence"], isotonic(fit["right"].to_numpy(), fit["n"].to_numpy())) if len(fit) else np.full(len(at), None)
    return pd.DataFrame({"run_id": counts["run_id"], "confidence": at, "calibrated": values})


def calibration_curves(rows: DataFrame) -> DataFrame:
    """(run_id, confidence, calibrated) for rows (run_id, confidence, right, held_out), fitted on those not held out."""
    counts = rows.groupBy("run_id", "confidence").agg(
        F.count_if(~F.col("held_out")).alias("n"), F.count_if(~F.col("held_out") & F.col("right")).alias("right"))
    return counts.groupBy("run_id").applyInPandas(_curve, _CURVE)
