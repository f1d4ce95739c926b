"""Shared building blocks of the named jobs: the prepared corpus and its splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glossa.functions.text import clean_text, tokenize
from glossa.operators.sampling import stratified_split
from glossa.session import scratch_path, write_and_reload
from glossa.sources.corpus import labelled_articles, read_articles

DEV_FRACTION = "0.1"
MAX_TOKENS = 10000
SEQ_LEN = 128
SPLIT_COLUMNS = ["article_id", "label", "y", "split"]


def with_tokens(df: DataFrame, text: str = "description") -> DataFrame:
    """Adds `cleaned` and `tokens` computed from the raw text column."""
    return df.withColumn("cleaned", clean_text(text)).withColumn("tokens", tokenize("cleaned"))


def split_corpus(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct labelled articles with split train/dev/test (shipped test stays test).

    Besides article_id, label, y and split the rows have the named columns. The cut-offs come from
    a written table of keys, labels and splits, so that texts are read once.
    """
    corpus = labelled_articles(read_articles(spark, tables_dir))
    keys = write_and_reload(corpus.select(*SPLIT_COLUMNS), scratch_path(spark, "split_keys"))
    if columns:
        return stratified_split(corpus.select(*SPLIT_COLUMNS, *columns), fraction=DEV_FRACTION, keys=keys)
    return stratified_split(keys, fraction=DEV_FRACTION)


def split_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(article_id, split, y, tokens) of all labelled articles, written once for the steps that share it."""
    split = with_tokens(split_corpus(spark, tables_dir, columns=["description"]))
    return write_and_reload(split.select("article_id", "split", "y", "tokens"), scratch_path(spark, "tokens"))


def train_rows(split_df: DataFrame) -> DataFrame:
    return split_df.where(F.col("split") == "train")
