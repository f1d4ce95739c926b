"""Token statistics, vocabulary fitting and id encoding.

Tokens are counted where the documents are, a bounded portion at a time, and only these counts are
aggregated by token. So no task keeps a row for every token of its documents, and a token present in every
document reaches the shuffle as one row per task. The vocabulary is bounded by `max_tokens`, which is what makes
broadcasting it safe.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAD, UNK = "<pad>", "<unk>"
PAD_ID, UNK_ID = 0, 1
RESERVED = 2
# Vocabularies up to this many entries are broadcast to the encoding tasks.
BROADCAST_VOCAB_ROWS = 5_000_000
# Tokens that are counted at once; a longer document is counted by itself.
PORTION_TOKENS = 1 << 20


def term_frequencies(docs: DataFrame, key: str = "article_id", tokens: str = "tokens",
                     keep: list[str] | None = None, outer: bool = False) -> DataFrame:
    """(key, keep..., token, tf): occurrences of each token in each document.

    The group key starts with the document key, so a corpus already hash-partitioned by
    it (as de-duplication leaves it) is aggregated in place without a shuffle. With
    outer=True a document without tokens keeps one row with a null token and tf 0.
    """
    keep = keep or []
    gen = F.explode_outer if outer else F.explode
    exploded = docs.select(key, *keep, gen(tokens).alias("token"))
    return exploded.groupBy(key, *keep, "token").agg(
        F.count("token").cast("int").alias("tf")
    )


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches' documents in portions of about PORTION_TOKENS tokens, each in the order of its keys."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.list_value_length(batch["tokens"]), 0).to_numpy(zero_copy_only=False))
        starts = np.flatnonzero(np.diff(ends // PORTION_TOKENS, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield pa.Table.from_batches([batch.slice(start, end - start)]).sort_by("key").combine_chunks()


def _count_portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in _portions(batches):
        lists, keys, groups = (docs[name].combine_chunks() for name in ("tokens", "key", "group"))
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        if not lengths.any():
            continue
        row = np.repeat(np.arange(len(docs)), lengths)
        words = lists.flatten().dictionary_encode(null_encoding="encode")
        group = groups.dictionary_encode(null_encoding="encode").indices.to_numpy()
        _, first, term, n = np.unique(group[row] * len(words.dictionary) + words.indices.to_numpy(),
                                      return_index=True, return_inverse=True, return_counts=True)
        document = keys.dictionary_encode(null_encoding="encode").indices.to_numpy().astype(np.int64)
        n_docs = np.bincount(np.unique(document[row] * len(n) + term) % len(n), minlength=len(n))
        # Documents are in the order of their keys, so a token's first place here is its first appearance.
        offset = first - (np.cumsum(lengths) - lengths)[row[first]]
        yield pa.record_batch([groups.take(pa.array(row[first])), words.dictionary.take(words.indices.take(pa.array(first))), pa.array(n, pa.int64()),
                               pa.array(n_docs, pa.int64()), keys.take(pa.array(row[first])), pa.array(offset, pa.int32())],
                              names=["group", "token", "n", "n_docs", "first_key", "first_offset"])


def counts_by_token(docs: DataFrame, key: str = "article_id", tokens: str = "tokens", group: str | None = None) -> DataFrame:
    """([group,] token, n, n_docs, first_key, first_offset): occurrences, documents with the token, and its first
    appearance (smallest key, then offset). Each document is one row."""
    by = F.lit(0) if group is None else F.col(group)
    rows = docs.select(by.alias("group"), F.col(key).alias("key"), F.col(tokens).alias("tokens"))
    long, kinds = T.LongType(), {f.name: f.dataType for f in rows.schema}
    schema = T.StructType([T.StructField(name, kind) for name, kind in [
        ("group", kinds["group"]), ("token", T.StringType()), ("n", long), ("n_docs", long), ("first_key", kinds["key"]), ("first_offset", T.IntegerType())]])
    found = rows.mapInArrow(_count_portions, schema).withColumnRenamed("group", group or "group")
    return found.groupBy(*[group] if group else [], "token").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"), F.min("first_key").alias("first_key"),
        F.min_by("first_offset", "first_key").alias("first_offset"))


def token_counts(docs: DataFrame, key: str = "article_id", tokens: str = "tokens") -> DataFrame:
    """(token, n, n_docs, first_<key>): occurrences, containing documents, smallest key."""
    return counts_by_token(docs, key, tokens).select("token", "n", "n_docs", F.col("first_key").alias(f"first_{key}"))


def ranked_token_counts(docs: DataFrame, key: str = "article_id", tokens: str = "tokens") -> DataFrame:
    """(token, freq, first_key, first_offset): counts and the first appearance."""
    return counts_by_token(docs, key, tokens).select("token", F.col("n").alias("freq"), "first_key", "first_offset")


def build_vocab(docs: DataFrame, max_tokens: int = 10000, key: str = "article_id",
                tokens: str = "tokens") -> DataFrame:
    """(token_id, token, freq): '<pad>' 0 and '<unk>' 1, then the top max_tokens - 2 tokens
    by count, ties by first appearance (smallest key, then offset)."""
    spark = docs.sparkSession
    reserved = spark.createDataFrame(
        [(PAD_ID, PAD, 0), (UNK_ID, UNK, 0)], "token_id int, token string, freq bigint"
    )
    k = max_tokens - RESERVED
    if k <= 0:
        return reserved
    order = [F.desc("freq"), F.asc("first_key"), F.asc("first_offset")]
    top = ranked_token_counts(docs, key, tokens).orderBy(*order).limit(k)
    ranked = top.withColumn("token_id", (F.row_number().over(Window.orderBy(*order)) + RESERVED - 1).cast("int"))
    return reserved.unionByName(ranked.select("token_id", "token", F.col("freq").cast("long")))


def _vocab_side(vocab: DataFrame, known_small: bool) -> DataFrame:
    side = vocab.select("token", F.col("token_id").alias("_id"))
    return F.broadcast(side) if known_small else side


def token_ids(tokens: Column, vocab: DataFrame, unk_id: int = UNK_ID) -> Column:
    """The ids of an array of tokens, looked up in a vocabulary that every task holds; [] for null."""
    entries = vocab.select("token", F.col("token_id").cast("int").alias("token_id")).toArrow().combine_chunks()
    known = vocab.sparkSession.sparkContext.broadcast(entries)

    @F.arrow_udf("array<int>")
    def look_up(lists: pa.Array) -> pa.Array:
        at = pc.index_in(lists.flatten(), value_set=known.value["token"].combine_chunks())
        ids = pc.fill_null(known.value["token_id"].combine_chunks().take(at), unk_id)
        ends = pc.cumulative_sum(pc.list_value_length(lists))
        return pa.ListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int32()), ends.cast(pa.int32())]), ids)

    return look_up(F.coalesce(tokens, F.array().cast("array<string>")))


def encode_tokens(docs: DataFrame, vocab: DataFrame, key: str = "article_id", tokens: str = "tokens",
                  max_length: int | None = None, vocab_is_small: bool = True,
                  unk_id: int = UNK_ID, keep: list[str] | None = None) -> DataFrame:
    """(key, keep..., ids): each token's id in `vocab`, else `unk_id`, in token order.

    With max_length the tokens are cut before the lookup. A small vocabulary goes to every task, which
    encodes documents where they are. Otherwise tokens are joined with it and regrouped by key; the kept columns
    join afterwards, so that no token carries them. A document without tokens gives [].
    """
    toks = F.col(tokens) if max_length is None else F.slice(tokens, 1, max_length)
    keep = keep or []
    if vocab_is_small:
        return docs.select(key, *keep, token_ids(toks, vocab, unk_id).alias("ids"))
    exploded = docs.select(key, F.posexplode_outer(toks).alias("_p", "token"))
    looked = exploded.join(_vocab_side(vocab, False), "token", "left")
    item = F.when(F.col("_p").isNotNull(), F.struct("_p", F.coalesce("_id", F.lit(unk_id)).alias("_id")))
    grouped = looked.groupBy(F.col(key).alias("_key")).agg(F.array_sort(F.collect_list(item)).alias("_pairs"))
    ids = grouped.select("_key", F.transform("_pairs", lambda x: x["_id"]).cast("array<int>").alias("ids"))
    return docs.select(key, *keep).join(ids, F.col(key).eqNullSafe(F.col("_key"))).select(key, *keep, "ids")


def pad_ids(ids, length: int, pad_id: int = PAD_ID):
    """Keep the first `length` ids and right-pad with `pad_id` to exactly `length`."""
    col = F.col(ids) if isinstance(ids, str) else ids
    cut = F.slice(col, 1, length)
    return F.concat(cut, F.array_repeat(F.lit(pad_id), F.lit(length) - F.size(cut))).cast("array<int>")


def encode_and_pad(docs: DataFrame, vocab: DataFrame, length: int = 128, key: str = "article_id",
                   tokens: str = "tokens", vocab_is_small: bool = True, keep: list[str] | None = None) -> DataFrame:
    """(key, keep..., ids): fixed-length id sequences, truncated early to avoid needless lookups."""
    enc = encode_tokens(docs, vocab, key, tokens, max_length=length, vocab_is_small=vocab_is_small, keep=keep)
    return enc.select(key, *(keep or []), pad_ids("ids", length).alias("ids"))


def vocab_fits_broadcast(vocab: DataFrame) -> bool:
    return vocab.limit(BROADCAST_VOCAB_ROWS + 1).count() <= BROADCAST_VOCAB_ROWS


def vocab_compare(stored: DataFrame, fitted: DataFrame) -> DataFrame:
    """(token, stored_id, fitted_id, status) over the union of two vocabularies."""
    s = stored.select("token", F.col("token_id").alias("stored_id"))
    f = fitted.select("token", F.col("token_id").alias("fitted_id"))
    status = (
        F.when(F.col("stored_id").isNull(), "gained")
        .when(F.col("fitted_id").isNull(), "lost")
        .when(F.col("stored_id") == F.col("fitted_id"), "same")
        .otherwise("moved")
    )
    return s.join(f, "token", "full").withColumn("status", status)


def oov_counts(docs: DataFrame, vocab: DataFrame, group: str = "split", tokens: str = "tokens",
               vocab_is_small: bool = True) -> DataFrame:
    """(group, n_tokens, n_unknown, share): tokens per group and those the vocabulary lacks."""
    exploded = docs.select(group, F.explode_outer(tokens).alias("token")).withColumn(
        "tf", F.when(F.col("token").isNotNull(), 1).otherwise(0)
    )
    known = _vocab_side(vocab, vocab_is_small)
    looked = exploded.join(known, "token", "left")
    agg = looked.groupBy(group).agg(
        F.sum("tf").cast("long").alias("n_tokens"),
        F.sum(F.when(F.col("token").isNotNull() & F.col("_id").isNull(), F.col("tf")).otherwise(0))
        .cast("long").alias("n_unknown"),
    )
    return agg.withColumn("share", F.try_divide(F.col("n_unknown"), F.col("n_tokens")).cast("double"))
