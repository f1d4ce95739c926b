"""Exact, repeatable splitting, shuffling and sampling without a global sort.

Every random choice is a seeded hash of the row key, so results do not depend on
partitioning or input order. Exact sizes come from small count tables: rows are counted
per (group, hash prefix), running offsets over that small table locate the one bucket per
group where a cut falls, and only that bucket is ranked.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPLIT_SEED = 1337


def md5_key(seed: int, key: str = "article_id") -> Column:
    """Lower-case hex MD5 of '<seed>:<key>' — the repeatable random order of the rows."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def _cutoffs(rows: DataFrame, group: str, quota: DataFrame, order_key: str, key: str,
             prefix_len: int) -> DataFrame:
    """Per group, the (order_key, key) of the last row inside its quota.

    rows: (group, order_key, key); quota: (group, quota). Returns (group, cut) where cut is
    a struct comparable with struct(order_key, key); groups with quota 0 get no row.
    """
    bucketed = rows.withColumn("_b", F.substring(order_key, 1, prefix_len))
    stats = bucketed.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_start", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    boundary = (
        stats.join(F.broadcast(quota), group)
        .where((F.col("_start") < F.col("quota")) & (F.col("_start") + F.col("_n") >= F.col("quota")))
        .select(group, "_b", (F.col("quota") - F.col("_start")).alias("_k"))
    )
    in_bucket = bucketed.join(F.broadcast(boundary), [group, "_b"])
    rank = F.row_number().over(Window.partitionBy(group).orderBy(order_key, key))
    return (
        in_bucket.withColumn("_r", rank)
        .where(F.col("_r") == F.col("_k"))
        .select(group, F.struct(F.col(order_key).alias("h"), F.col(key).alias("k")).alias("cut"))
    )


def stratified_split(corpus: DataFrame, fraction: str | Decimal = "0.1", seed: int = SPLIT_SEED,
                     label: str = "label", key: str = "article_id", split_col: str = "split",
                     from_split: str = "train", to_split: str = "dev",
                     prefix_len: int = 4, keys: DataFrame | None = None) -> DataFrame:
    """Move an exact, class-stratified share of the `from_split` rows to `to_split`.

    With n rows (n_c of class c): D = ceil(fraction * n); q_c = floor(D n_c / n); the
    D - sum(q_c) spare places go to the classes with the largest remainders, ties to the
    lower label. Within a class rows are ordered by md5('<seed>:<key>'), then key, and the
    first q_c move. Other rows keep their split. All arithmetic is exact. `keys` has the same
    rows with only the key, label and split; given it, `corpus` is read just once.
    """
    frac = Decimal(str(fraction))
    h = md5_key(seed, key)
    pool = (corpus if keys is None else keys).where(F.col(split_col) == from_split).select(label, key, h.alias("_h"))
    per_class = pool.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    totals = Window.partitionBy()
    dev_size = F.ceil(F.col("n") * F.lit(frac)).cast("long")
    quota = (
        per_class.withColumn("n", F.sum("n_c").over(totals))
        .withColumn("d", dev_size)
        .withColumn("q", F.expr("cast((d * n_c) div n as bigint)"))
        .withColumn("rem", F.expr("(d * n_c) % n"))
        .withColumn("spare", F.col("d") - F.sum("q").over(totals))
        .withColumn("rk", F.row_number().over(Window.orderBy(F.desc("rem"), F.col(label))))
        .select(label, (F.col("q") + F.when(F.col("rk") <= F.col("spare"), 1).otherwise(0)).alias("quota"))
    )
    cuts = _cutoffs(pool, label, quota, "_h", key, prefix_len)
    moved = F.struct(h.alias("h"), F.col(key).alias("k")) <= F.col("cut")
    return (
        corpus.join(F.broadcast(cuts), label, "left")
        .withColumn(
            split_col,
            F.when((F.col(split_col) == from_split) & F.coalesce(moved, F.lit(False)), F.lit(to_split))
            .otherwise(F.col(split_col)),
        )
        .drop("cut")
    )


def nested_samples(rows: DataFrame, steps: int, seed: int = SPLIT_SEED, label: str = "label", key: str = "article_id",
                   prefix_len: int = 4) -> DataFrame:
    """Adds `step`, from 1 to `steps`: the rows up to a step are half (rounded up) of each label's rows up to the next one.

    Rows are taken in the order of `stratified_split`. The last step has all rows.
    """
    h = md5_key(seed, key)
    pool = rows.select(label, key, h.alias("_h"))
    sizes = pool.groupBy(label).agg(F.count(key).alias("n"))
    out = rows.withColumn("step", F.lit(steps))
    for step in range(steps - 1, 0, -1):
        quota = sizes.select(label, F.ceil(F.col("n") / 2 ** (steps - step)).alias("quota"))
        cuts = _cutoffs(pool, label, quota, "_h", key, prefix_len)
        inside = F.struct(h.alias("h"), F.col(key).alias("k")) <= F.col("cut")
        out = out.join(F.broadcast(cuts), label, "left").withColumn("step", F.when(inside, step).otherwise(F.col("step"))).drop("cut")
    return out


def epoch_batches(rows: DataFrame, epochs: int = 3, batch_size: int = 256, seed: int = SPLIT_SEED,
                  key: str = "article_id", bucket_bits: int = 16, first_epoch: int = 1) -> DataFrame:
    """Reshuffle rows every epoch and cut them into consecutive mini-batches.

    The order of epoch e is xxhash64(seed, e, key), then key. Exact global positions come
    from counts per (epoch, top hash bits) and a rank inside each bucket, so no task ever
    sorts the whole epoch. Output: (epoch, key, batch_no) with the short batch last.
    """
    base = rows.select(key).withColumn("epoch", F.explode(F.sequence(F.lit(first_epoch), F.lit(epochs))))
    hashed = base.withColumn("_h", F.xxhash64(F.lit(seed), F.col("epoch"), F.col(key)))
    hashed = hashed.withColumn("_b", F.shiftright(F.col("_h"), 64 - bucket_bits))
    stats = hashed.groupBy("epoch", "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("epoch").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_start", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    ranked = hashed.join(F.broadcast(stats), ["epoch", "_b"]).withColumn(
        "_r", F.row_number().over(Window.partitionBy("epoch", "_b").orderBy("_h", key))
    )
    position = F.col("_start") + F.col("_r") - 1
    return ranked.select(
        F.col("epoch").cast("int").alias("epoch"),
        key,
        F.floor(position / batch_size).cast("int").alias("batch_no"),
    )


def hash_sample(rows: DataFrame, group_cols: list[str], n: int | None, seed: int = SPLIT_SEED,
                key: str = "article_id") -> DataFrame:
    """Per group, the n rows with the smallest md5('<seed>:<key>'), ties by key.

    n null or not positive keeps every row. The filter on row_number lets Spark insert a
    partial per-group limit before the shuffle, so each task sends at most n rows a group.
    """
    if n is None or n <= 0:
        return rows
    w = Window.partitionBy(*group_cols).orderBy(md5_key(seed, key), F.col(key))
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
