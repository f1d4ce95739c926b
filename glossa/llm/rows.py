"""Row identities and row removal shared by the corpus operators.

Operators name documents by an integer id. Real tables also hold rows without an id and rows
that repeat, so every decision is keyed by an id that is never null, and a decision is applied
to the full rows by that key, whatever other columns they have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glossa.session import count_at_most, scratch_path, write_and_reload

#: Up to so many keys (16 bytes each) are sent to every executor; more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000


def known_id(doc_id: str = "doc_id", text: str = "text") -> Column:
    """The document id; for rows without one, a stand-in above all real ids, made from the text."""
    stand_in = F.xxhash64(text).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    return F.coalesce(F.col(doc_id).cast("long"), stand_in)


def written(df: DataFrame, name: str) -> DataFrame:
    """The table, written to the shared scratch folder and read back."""
    return write_and_reload(df, scratch_path(df.sparkSession, name), compression="zstd")


def _keyed(docs: DataFrame, key: list[Column]) -> DataFrame:
    return docs.select(F.struct("*").alias("row"), *[k.alias(f"key{i}") for i, k in enumerate(key)])


def _named(keys: DataFrame) -> DataFrame:
    return keys.toDF(*[f"key{i}" for i in range(len(keys.columns))])


def _join_keys(keyed: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    if count_at_most(keys, BROADCAST_KEYS) <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return keyed.join(keys, keys.columns, how)


def without(docs: DataFrame, key: list[Column], dropped: DataFrame) -> DataFrame:
    """The rows of `docs` whose key is not in `dropped`, a written table with the key's columns."""
    return _join_keys(_keyed(docs, key), _named(dropped), "left_anti").select("row.*")


def one_row_each(docs: DataFrame, key: list[Column], dropped: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows whose key is not in `dropped`, and of rows that share a key only one.

    `kept` has the key of every row that stays, once for each row. Only rows whose key occurs
    more than once in it are compared with each other; all others pass without a shuffle.
    """
    keys = _named(kept)
    repeated = written(keys.groupBy(*keys.columns).count().where("count > 1").drop("count"), "repeated")
    keyed = _join_keys(_keyed(docs, key), _named(dropped), "left_anti")
    if repeated.isEmpty():
        return keyed.select("row.*")
    single = _join_keys(keyed, repeated, "left_anti")
    several = _join_keys(keyed, repeated, "left_semi").groupBy(*repeated.columns).agg(F.first("row").alias("row"))
    return single.select("row.*").unionByName(several.select("row.*"))
