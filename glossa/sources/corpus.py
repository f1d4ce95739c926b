"""The labelled corpus: declared schemas, loading, de-duplication, label checks and upserts.

An article is identified by `article_id`; repeated deliveries of an article are copies,
so keeping one row per key is exact. De-duplicating hash-partitions the corpus by
`article_id`, and the per-article jobs downstream reuse that partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glossa.session import read_table

NUM_CLASSES = 4

ARTICLES_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

CLASS_NAMES_SCHEMA = T.StructType(
    [T.StructField("label", T.IntegerType()), T.StructField("name", T.StringType())]
)


def read_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw articles table, read with its declared schema."""
    return read_table(spark, tables_dir, "articles", ARTICLES_SCHEMA)


def read_class_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "class_names", CLASS_NAMES_SCHEMA)


def distinct_articles(articles: DataFrame) -> DataFrame:
    """One row per article_id (repeats of a key are identical copies)."""
    return articles.dropDuplicates(["article_id"])


def valid_label(label="label", num_classes: int = NUM_CLASSES):
    col = F.col(label) if isinstance(label, str) else label
    return col.isNotNull() & col.between(1, num_classes)


def zero_base_labels(articles: DataFrame, num_classes: int = NUM_CLASSES) -> DataFrame:
    """Adds `y = label - 1` for labels 1..K, null otherwise."""
    return articles.withColumn(
        "y", F.when(valid_label("label", num_classes), F.col("label") - 1).cast("int")
    )


def labelled_articles(articles: DataFrame, num_classes: int = NUM_CLASSES) -> DataFrame:
    """Distinct articles with a valid label and their 0-based target `y`."""
    return zero_base_labels(distinct_articles(articles), num_classes).where(F.col("y").isNotNull())


@dataclass
class KeyedCorpus:
    """The keyed corpus and its quarantine side output."""

    corpus: DataFrame
    quarantine: DataFrame


def key_corpus(articles: DataFrame, num_classes: int = NUM_CLASSES) -> KeyedCorpus:
    """Split distinct articles into usable keyed rows and quarantined ones with a reason."""
    distinct = distinct_articles(articles)
    reason = (
        F.when(F.col("label").isNull(), F.lit("null_label"))
        .when(~F.col("label").between(1, num_classes), F.lit("bad_label"))
    )
    tagged = distinct.withColumn("reason", reason)
    corpus = (
        tagged.where(F.col("reason").isNull())
        .select(
            "article_id",
            "split",
            "label",
            (F.col("label") - 1).cast("int").alias("y"),
            "description",
            "source",
        )
    )
    quarantine = tagged.where(F.col("reason").isNotNull()).select("article_id", "label", "reason")
    return KeyedCorpus(corpus, quarantine)


def name_labels(articles: DataFrame, class_names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Attach class names to labels; returns (named rows, rows whose label has no name).

    class_names is a fixed K-row dimension table, so it is broadcast.
    """
    distinct = distinct_articles(articles).where(F.col("label").isNotNull())
    names = F.broadcast(class_names.select("label", F.col("name").alias("class_name")))
    joined = distinct.select("article_id", "label").join(names, "label", "left")
    named = joined.where(F.col("class_name").isNotNull()).select("article_id", "label", "class_name")
    unknown = joined.where(F.col("class_name").isNull()).select("article_id", "label")
    return named, unknown


def class_name_of(class_names: DataFrame, label_col: str, out: str) -> DataFrame:
    """A lookup table (label_col, out) from the class_names dimension."""
    return F.broadcast(class_names.select(F.col("label").alias(label_col), F.col("name").alias(out)))


def merge_latest(current: DataFrame | None, incoming: DataFrame, key: str = "article_id",
                 order_col: str = "ingested_at") -> DataFrame:
    """Upsert: the union of the stored table and a new batch, keeping per key the row with
    the latest `order_col`. The choice is deterministic, so merging the same batch again, or
    batches in another order, yields the same table."""
    rows = incoming if current is None else current.unionByName(incoming)
    cols = [c for c in rows.columns]
    ordered = F.struct(*[F.col(order_col)] + [F.col(c) for c in cols if c != order_col])
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), ordered).alias("r"))
    return latest.select("r.*")
