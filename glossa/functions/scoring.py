"""Column expressions over class scores: argmax, softmax confidence and cross-entropy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_argmax(logits) -> Column:
    """0-based index of the first largest value; null for a null or empty array."""
    arr = _col(logits)
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def predicted_class(label_pred, logits) -> Column:
    """The model's own label when it gave one, else the first largest logit."""
    return F.coalesce(_col(label_pred).cast("int"), first_argmax(logits))


def log_sum_exp(logits) -> Column:
    """ln(sum(exp(x))) computed after shifting by the maximum, so it cannot overflow."""
    arr = _col(logits)
    m = F.array_max(arr).cast("double")
    total = F.aggregate(arr, F.lit(0.0).cast("double"), lambda acc, x: acc + F.exp(x.cast("double") - m))
    return m + F.log(total)


def softmax_at(logits, index) -> Column:
    """Softmax probability of the class at 0-based `index`."""
    arr = _col(logits)
    picked = F.element_at(arr, _col(index) + 1).cast("double")
    return F.exp(picked - log_sum_exp(arr))


def max_softmax(logits) -> Column:
    """Largest softmax probability of a score vector."""
    arr = _col(logits)
    return F.exp(F.array_max(arr).cast("double") - log_sum_exp(arr))


def cross_entropy(logits, y) -> Column:
    """ln(sum(exp(logits))) - logits[y] for a 0-based true class y."""
    arr = _col(logits)
    return log_sum_exp(arr) - F.element_at(arr, _col(y) + 1).cast("double")
