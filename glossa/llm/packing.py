"""Batches of similar length for training, with as little padding as a number of buckets allows.

The lengths of all sequences are counted over the corpus. Dynamic programming over that histogram
finds the bucket boundaries with the least total padding. Inside each bucket sequences are then
numbered without gaps and cut into batches that hold the token budget at the bucket's length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from glossa.llm.byte_tokens import read_tokenizer, token_count
from glossa.llm.rows import known_id, written
from glossa.session import read_table

MAX_LENGTH = 4096
BUCKETS = 12
BATCH_TOKENS = 65_536
#: Sequences are numbered in so many parts of each bucket at once.
_PARTS = 512


def word_count(text: str = "text") -> Column:
    """The number of words of a text, with one more for the end of the document."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)) + 1


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The largest length of each bucket, for the least total padding.

    `lengths` ascend and are distinct. cost[j] is the least padding of the first j lengths in the
    buckets so far; the next bucket takes lengths i to j at the price of lengths[j] for each.
    """
    lengths = np.asarray(lengths, np.float64)
    rows = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    tokens = np.concatenate([[0], np.cumsum(lengths * counts)])
    n = len(lengths)
    cost, back = np.concatenate([[0], np.full(n, np.inf)]), []
    for _ in range(min(buckets, n)):
        step, best = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        for j in range(1, n + 1):
            price = cost[:j] + lengths[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
            best[j] = int(np.argmin(price))
            step[j] = price[best[j]]
        cost = step
        back.append(best)
    ends, j = [], n
    for best in reversed(back):
        ends.append(int(lengths[j - 1]))
        j = best[j]
    return ends[::-1]


def packed(
    docs: DataFrame, length: Column | None = None, doc_id: str = "doc_id", text: str = "text",
    max_length: int = MAX_LENGTH, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """One row for each sequence: doc_id, piece, start, n_tokens, bucket, padded_length, batch, slot.

    `length` counts a document's tokens, as `token_count` does for a tokenizer; without it, words
    and an end mark are counted, and all limits are in words. Documents
    longer than `max_length` are cut into pieces, so that all their tokens are used; an empty or
    null text is a sequence of its end mark alone. (bucket, batch) names a batch and slot the row
    in it; all batches of a bucket are full but for the last. Rows that repeat are packed as often as they occur.
    """
    length = word_count(text) if length is None else length
    sizes = docs.select(F.col(doc_id).cast("long").alias("doc_id"), known_id(doc_id, text).alias("id"), length.cast("long").alias("total"))
    pieces = sizes.select("*", F.explode(F.sequence(F.lit(0), F.ceil(F.col("total") / max_length).cast("int") - 1)).alias("piece"))
    start = F.col("piece").cast("long") * max_length
    pieces = written(pieces.select("doc_id", "id", "piece", start.alias("start"), F.least(F.col("total") - start, F.lit(max_length)).alias("n_tokens")), "pieces")
    histogram = pieces.groupBy("n_tokens").count().orderBy("n_tokens").collect()  # max_length rows at most
    ends = best_boundaries(np.array([r[0] for r in histogram]), np.array([r[1] for r in histogram]), buckets) if histogram else [max_length]
    bucket, padded = F.lit(0), F.lit(ends[0])
    for i, end in enumerate(ends[:-1]):
        bucket = F.when(F.col("n_tokens") > end, i + 1).otherwise(bucket)
        padded = F.when(F.col("n_tokens") > end, ends[i + 1]).otherwise(padded)
    placed = pieces.withColumn("bucket", bucket).withColumn("padded_length", padded.cast("long")).withColumn(
        "part", F.pmod(F.xxhash64("id", "piece"), F.lit(_PARTS)))
    counts = placed.groupBy("bucket", "part").count()  # buckets * _PARTS rows at most
    before = F.sum("count").over(W.partitionBy("bucket").orderBy("part")) - F.col("count")
    offsets = counts.select("bucket", "part", before.alias("before"))
    number = F.row_number().over(W.partitionBy("bucket", "part").orderBy("id", "piece")) - 1
    rank = F.col("number") + F.col("before")
    rows = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_length")))
    return placed.withColumn("number", number).join(F.broadcast(offsets), ["bucket", "part"]).select(
        "doc_id", "piece", "start", "n_tokens", "bucket", "padded_length",
        F.floor(rank / rows).alias("batch"), (rank % rows).alias("slot"))


def packing_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in the training batches, by the tokens of its text."""
    return packed(read_table(spark, tables_dir, "documents"), token_count(read_tokenizer(tokenizer_dir)))
