import hashlib
import math

from pyspark.sql import functions as F

from glossa.operators import sampling


def _corpus(spark, n=400, parts=5):
    rows = [(1000 + 7 * i, "test" if i % 9 == 0 else "train", 1 + (i * i) % 4) for i in range(n)]
    return spark.createDataFrame(rows, "article_id long, split string, label int").repartition(parts), rows


def _python_split(rows):
    train = [r for r in rows if r[1] == "train"]
    n = len(train)
    d = -(-n // 10)
    by = {}
    for r in train:
        by.setdefault(r[2], []).append(r[0])
    q = {c: d * len(v) // n for c, v in by.items()}
    rem = sorted(by, key=lambda c: (-(d * len(by[c]) % n), c))
    for c in rem[: d - sum(q.values())]:
        q[c] += 1
    dev = set()
    for c, ids in by.items():
        ids.sort(key=lambda a: (hashlib.md5(f"1337:{a}".encode()).hexdigest(), a))
        dev |= set(ids[: q[c]])
    return dev, d


def test_split_matches_python_and_ignores_partitioning(spark):
    df, rows = _corpus(spark)
    want_dev, d = _python_split(rows)
    got = sampling.stratified_split(df)
    dev = {r.article_id for r in got.where(F.col("split") == "dev").collect()}
    assert dev == want_dev and len(dev) == d
    again = sampling.stratified_split(df.repartition(1).orderBy(F.desc("article_id")))
    assert {r.article_id for r in again.where(F.col("split") == "dev").collect()} == dev
    assert got.where(F.col("split") == "test").count() == sum(1 for r in rows if r[1] == "test")


def test_split_with_tiny_prefix_buckets(spark):
    df, rows = _corpus(spark, n=97)
    want_dev, _ = _python_split(rows)
    got = sampling.stratified_split(df, prefix_len=1)
    assert {r.article_id for r in got.where(F.col("split") == "dev").collect()} == want_dev


def test_epoch_batches_laws(spark):
    df, rows = _corpus(spark, n=700)
    b = sampling.epoch_batches(df, epochs=3, batch_size=256).collect()
    n = len(rows)
    for e in (1, 2, 3):
        ep = [r for r in b if r.epoch == e]
        assert sorted(r.article_id for r in ep) == sorted(r[0] for r in rows)
        sizes = {}
        for r in ep:
            sizes[r.batch_no] = sizes.get(r.batch_no, 0) + 1
        nb = math.ceil(n / 256)
        assert sorted(sizes) == list(range(nb))
        assert all(sizes[i] == 256 for i in range(nb - 1)) and sizes[nb - 1] == n - 256 * (nb - 1)
    orders = [tuple(sorted((r.batch_no, r.article_id) for r in b if r.epoch == e)) for e in (1, 2, 3)]
    assert len(set(orders)) > 1
    again = sampling.epoch_batches(df.repartition(2), epochs=3, batch_size=256).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, b))


def test_hash_sample_all_when_n_not_positive(spark):
    df, rows = _corpus(spark, n=50)
    df = df.withColumn("run_id", F.lit(1))
    for n in (None, 0, -1, 1000):
        assert sampling.hash_sample(df, ["run_id"], n).count() == 50
    assert sampling.hash_sample(df, ["run_id"], 10).count() == 10
