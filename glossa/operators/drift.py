"""Distance between the token distribution of groups of documents and that of a base."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glossa.operators.vocab import UNK_ID


def _id_counts(docs: DataFrame, vocab: DataFrame, groups: list[str], tokens: str) -> DataFrame:
    """(groups..., id, n, docs): occurrences of each id; `docs` adds up to the documents of a group.

    A document without tokens counts under a null id.
    """
    exploded = docs.select(*groups, F.posexplode_outer(tokens).alias("_p", "token"))
    looked = exploded.join(F.broadcast(vocab.select("token", "token_id")), "token", "left")
    token_id = F.when(F.col("token").isNotNull(), F.coalesce("token_id", F.lit(UNK_ID)))
    return looked.groupBy(*groups, token_id.alias("id")).agg(
        F.count("token").alias("n"), F.count_if(F.coalesce("_p", F.lit(0)) == 0).alias("docs"))


def token_drift(docs: DataFrame, base: DataFrame, vocab: DataFrame, groups: list[str],
                tokens: str = "tokens") -> DataFrame:
    """(groups..., n_articles, n_tokens, unknown_share, distance) for every group with a token.

    distance is the Jensen-Shannon divergence in bits between the ids of the group and those of
    `base`; tokens outside the vocabulary share one id. An id that a group lacks adds half its share of the
    base, so only ids that occur in the group are joined. Without any token in `base` all distances
    are 1. The vocabulary has a fixed largest size and is broadcast, and so are the base's shares.
    """
    base_ids = _id_counts(base, vocab, [], tokens).where("id is not null")
    base_ids = base_ids.select("id", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("q"))
    counts = _id_counts(docs, vocab, groups, tokens)
    shares = counts.withColumn("p", F.try_divide("n", F.sum("n").over(Window.partitionBy(*groups))))
    joined = shares.join(F.broadcast(base_ids), "id", "left").withColumn("q", F.coalesce("q", F.lit(0.0)))
    middle = (F.col("p") + F.col("q")) / 2
    term = lambda share: F.when(F.col(share) > 0, F.col(share) * F.log2(F.col(share) / middle)).otherwise(0.0)
    found = joined.groupBy(*groups).agg(
        F.sum("docs").alias("n_articles"), F.sum("n").alias("n_tokens"),
        (F.coalesce(F.sum(F.when(F.col("id") == UNK_ID, F.col("n"))), F.lit(0)) / F.sum("n")).alias("unknown_share"),
        F.sum(term("p") + term("q")).alias("_seen"), F.sum("q").alias("_met")).where("n_tokens > 0")
    distance = (F.col("_seen") + 1 - F.col("_met")) / 2
    return found.select(
        *groups, "n_articles", "n_tokens", "unknown_share", F.greatest(F.lit(0.0), F.least(F.lit(1.0), distance)).alias("distance"))
