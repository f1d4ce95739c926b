"""Calibrated confidence and weak slices, against plain computations."""

from collections import Counter
from math import comb

import numpy as np
import pytest

from glossa.operators.calibration import isotonic
from glossa.operators.slices import tail_probability, weak_slices
from glossa.plans import audits
from glossa.plans.evaluation import evaluated


def test_tail_probability_equals_counting():
    cases = [(n, k, 40, e) for e in (0, 7, 40) for n in (1, 12, 40) for k in range(n + 1)]
    exact = [sum(comb(e, x) * comb(t - e, n - x) for x in range(k, min(n, e) + 1) if n - x <= t - e) / comb(t, n) for n, k, t, e in cases]
    assert tail_probability(*zip(*cases)) == pytest.approx(exact, abs=1e-12)


def test_weak_slices_count_every_combination(spark, sf001):
    rows = audits.weak_slices(spark, sf001).collect()
    ev = evaluated(spark, sf001, extra=["source"]).collect()
    n, wrong = Counter(), Counter()
    for r in ev:
        for key in ((r.run_id, r.source, None), (r.run_id, None, r.y + 1), (r.run_id, r.source, r.y + 1)):
            n[key] += 1
            wrong[key] += r.y != r.prediction
    found = {(r.run_id, r.source, r.label): (r.n, r.n_errors) for r in rows if r.month is None and r.length is None}
    assert found == {k: (c, wrong[k]) for k, c in n.items() if c >= 20}
    assert len({tuple(r)[:5] for r in rows}) == len(rows) and any(r.label and r.length for r in rows)
    for run in {r.run_id for r in rows}:
        p = np.array(sorted(r.p_value for r in rows if r.run_id == run))
        rate = p * len(p) / np.searchsorted(p, p, "right")
        q = np.minimum.accumulate(rate[::-1])[::-1]
        assert sorted(r.q_value for r in rows if r.run_id == run) == pytest.approx(q.tolist())
        assert all(r.p_value <= r.q_value * (1 + 1e-12) and r.q_value <= 1 for r in rows if r.run_id == run)


def test_rows_without_a_trait_are_only_in_slices_that_leave_it_open(spark):
    ev = spark.createDataFrame([(1, a, 0, a % 2, None if a < 3 else "may", "s") for a in range(7)],
                               "run_id long, article_id long, y int, prediction int, month string, source string")
    found = {(r.month, r.source): (r.n, r.n_errors) for r in weak_slices(ev, ["month", "source"], least_rows=1).collect()}
    assert found == {("may", None): (4, 2), ("may", "s"): (4, 2), (None, "s"): (7, 3)}


def test_isotonic_fit_has_the_least_error():
    right, n = np.array([1, 0, 2, 1, 3]), np.array([2, 1, 2, 3, 3])
    fit = isotonic(right, n)
    error = lambda f: np.sum(n * (f - right / n) ** 2)
    assert np.all(np.diff(fit) >= 0) and np.sum(fit * n) == pytest.approx(right.sum())
    rng = np.random.default_rng(1)
    assert all(error(fit) <= error(np.sort(rng.random(5))) + 1e-12 for _ in range(20_000))


def test_calibrated_confidence_keeps_its_laws(spark, sf001):
    rows = audits.calibrate_confidence(spark, sf001).collect()
    right = {(r.run_id, r.article_id): r.y == r.prediction for r in evaluated(spark, sf001).collect()}
    assert 0.3 < np.mean([r.held_out for r in rows]) < 0.7
    for run in {r.run_id for r in rows}:
        own = sorted((r for r in rows if r.run_id == run), key=lambda r: r.confidence)
        assert all(a.calibrated <= b.calibrated + 1e-12 for a, b in zip(own, own[1:]))
        fitted = [r for r in own if not r.held_out]
        assert np.mean([r.calibrated for r in fitted]) == pytest.approx(np.mean([right[run, r.article_id] for r in fitted]))
