"""Named jobs over landed JSON Lines records and the corpus table they feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glossa.session import read_table, scratch_path, write_and_reload
from glossa.sources import corpus as corpus_src
from glossa.sources import feed as feed_src


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed_src.allow_duplicate_json_keys(spark)
    lines = feed_src.distinct_lines(read_table(spark, tables_dir, "feed_lines"))
    return feed_src.parse_lines(lines)


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_src.normalized_records(_parsed(spark, tables_dir))


def read_jsonl_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good lines as corpus rows, written as a table; bad lines to a quarantine table."""
    parsed = _parsed(spark, tables_dir)
    root = scratch_path(spark, "feed")
    parsed = write_and_reload(parsed.drop("_v"), f"{root}/parsed")
    feed_src.quarantine_rows(parsed).write.mode("overwrite").parquet(f"{root}/quarantine")
    return write_and_reload(feed_src.corpus_rows(parsed), f"{root}/corpus")


def feed_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).groupBy("split", "reason").agg(F.count(F.lit(1)).alias("n"))


def upsert_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The articles merged into an empty corpus table keyed by article_id. Merging the same rows
    again, or in another order, changes nothing."""
    merged = corpus_src.merge_latest(None, corpus_src.read_articles(spark, tables_dir))
    return write_and_reload(merged, scratch_path(spark, "corpus_table")).select(*[f.name for f in corpus_src.ARTICLES_SCHEMA.fields])
