import pytest
from pyspark.sql import functions as F

from glossa.operators import evaluation as E

PAIRS = [(0, 0), (0, 0), (0, 0), (0, 1), (1, 1), (1, 3), (2, 0)]


def _ev(spark, pairs, run=1):
    return spark.createDataFrame(
        [(run, i, y, p) for i, (y, p) in enumerate(pairs)], "run_id long, article_id long, y int, prediction int"
    )


def test_accuracy_f1_and_counts(spark):
    ev = _ev(spark, PAIRS)
    assert E.accuracy(ev).first()["accuracy"] == pytest.approx(4 / 7)
    counts = E.confusion_counts(ev)
    f1 = {r.c: r.f1 for r in E.class_scores(counts).collect()}
    assert f1 == pytest.approx({0: 0.75, 1: 0.5, 2: 0.0, 3: 0.0})
    assert E.macro_f1(counts).first()["macro_f1"] == pytest.approx(0.3125)
    m = E.confusion_matrix(counts).first()["confusion_matrix"]
    assert m == [[3, 1, 0, 0], [0, 1, 0, 1], [1, 0, 0, 0], [0, 0, 0, 0]]


def test_rates_row_normalised(spark):
    from pyspark.sql import Window

    dense = E.dense_confusion(E.confusion_counts(_ev(spark, PAIRS)))
    rate = F.coalesce(F.try_divide(F.col("n"), F.sum("n").over(Window.partitionBy("y"))), F.lit(0.0))
    got = {(r.y, r.prediction): r.rate for r in dense.withColumn("rate", rate).collect()}
    want = [[0.75, 0.25, 0, 0], [0, 0.5, 0, 0.5], [1, 0, 0, 0], [0, 0, 0, 0]]
    assert got == pytest.approx({(i, j): want[i][j] for i in range(4) for j in range(4)})


PUBLISHED = {
    "cnn": ([[1681, 68, 71, 80], [66, 1780, 26, 28], [95, 14, 1531, 260], [69, 27, 154, 1650]],
            0.8739473684210526, 0.873906189963953),
    "lstm": ([[1683, 57, 94, 66], [33, 1812, 37, 18], [66, 17, 1655, 162], [64, 21, 188, 1627]],
             0.8917105263157895, 0.8918367093804697),
}


def test_published_matrices_reproduce_published_metrics(spark):
    rows = []
    for run, (m, _, _) in enumerate(PUBLISHED.values()):
        for y in range(4):
            for p in range(4):
                rows += [(run, y, p)] * m[y][p]
    ev = spark.createDataFrame([(r, i, y, p) for i, (r, y, p) in enumerate(rows)],
                               "run_id long, article_id long, y int, prediction int")
    got = {r.run_id: r for r in E.evaluate(ev).collect()}
    for run, (m, acc, f1) in enumerate(PUBLISHED.values()):
        assert got[run]["confusion_matrix"] == m
        assert got[run]["accuracy"] == pytest.approx(acc, abs=1e-12)
        assert got[run]["macro_f1"] == pytest.approx(f1, abs=1e-12)
    best = E.best_run(E.macro_f1(E.confusion_counts(ev))).first()
    assert best["run_id"] == 1


def test_best_run_tie_goes_to_later_run(spark):
    f1 = spark.createDataFrame([(1, 0.5), (2, 0.5), (0, 0.4)], "run_id long, macro_f1 double")
    assert E.best_run(f1).first()["run_id"] == 2


def test_model_agreement_matches_pair_counting(spark):
    import random

    rng = random.Random(3)
    rows = []
    for run in (5, 7, 9):
        for a in range(200):
            if rng.random() < 0.8:
                rows.append((run, a, a % 4, rng.randrange(4)))
    ev = spark.createDataFrame(rows, "run_id long, article_id long, y int, prediction int")
    got = {(r.run_a, r.run_b): r for r in E.model_agreement(ev).collect()}
    by = {}
    for run, a, y, p in rows:
        by.setdefault(run, {})[a] = (y, p)
    for ra, rb in [(5, 7), (5, 9), (7, 9)]:
        shared = set(by[ra]) & set(by[rb])
        ok_a = {a for a in shared if by[ra][a][0] == by[ra][a][1]}
        ok_b = {a for a in shared if by[rb][a][0] == by[rb][a][1]}
        r = got[(ra, rb)]
        assert r.n_shared == len(shared)
        assert r.n_both_right == len(ok_a & ok_b)
        assert r.n_a_only == len(ok_a - ok_b)
        assert r.n_b_only == len(ok_b - ok_a)
        assert r.n_both_wrong == len(shared - ok_a - ok_b)
        assert r.n_same_prediction == sum(by[ra][a][1] == by[rb][a][1] for a in shared)


def test_prediction_and_loss_expressions(spark):
    from glossa.functions.scoring import cross_entropy, first_argmax

    df = spark.createDataFrame([([1.0, 3.0, 3.0], 0), ([0.0, 0.0, 0.0, 0.0], 2), ([2.0, 0.0, 0.0, 0.0], 0), ([2.0, 0.0, 0.0, 0.0], 1)],
                               "l array<double>, y int")
    rows = df.select(first_argmax("l").alias("p"), cross_entropy("l", "y").alias("ce")).collect()
    assert rows[0]["p"] == 1
    assert [round(r["ce"], 6) for r in rows[1:]] == [1.386294, 0.340753, 2.340753]
