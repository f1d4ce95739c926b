"""Named jobs over the corpus text: keys, labels, splits, tokens, vocabularies and features.

Each job takes the Spark session and the folder holding the tables and returns a
DataFrame. Jobs that the workflow persists (the keyed corpus, the vocabulary, the
features, the idf table) write their table below the session's checkpoint folder and
return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glossa.functions.text import clean_text, tokenize
from glossa.operators import drift, sampling, vocab as vocab_ops
from glossa.operators.features import idf_table, tfidf_weights
from glossa.plans.common import MAX_TOKENS, SEQ_LEN, split_corpus, split_tokens, train_rows, with_tokens
from glossa.session import join_checked, read_table, scratch_path, write_and_reload
from glossa.sources import corpus as corpus_src


def _distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_src.distinct_articles(corpus_src.read_articles(spark, tables_dir))


def stored_vocab(spark: SparkSession, tables_dir: str, vocab_id: int) -> DataFrame:
    return read_table(spark, tables_dir, "vocab_entries").where(F.col("vocab_id") == vocab_id).select(
        "token_id", "token", "freq"
    )


def read_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed corpus of usable articles; invalid labels go to a quarantine table beside it."""
    keyed = corpus_src.key_corpus(corpus_src.read_articles(spark, tables_dir))
    root = scratch_path(spark, "read_corpus")
    keyed.quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    return write_and_reload(keyed.corpus, f"{root}/corpus")


def read_corpus_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine side output of read_corpus: (article_id, label, reason)."""
    return corpus_src.key_corpus(corpus_src.read_articles(spark, tables_dir)).quarantine


def zero_base_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_src.zero_base_labels(_distinct(spark, tables_dir)).select("article_id", "label", "y")


def name_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels with class names. A non-null label without a class name is an error: those
    articles are written to an error table, logged, and left out of the result."""
    import logging

    named, unknown = corpus_src.name_labels(corpus_src.read_articles(spark, tables_dir),
                                            corpus_src.read_class_names(spark, tables_dir))
    path = scratch_path(spark, "unnamed_labels")
    errors = write_and_reload(unknown, path)
    sample = errors.orderBy("article_id").limit(20).collect()
    if sample:
        logging.getLogger("glossa").error(
            "labels without a class name (table %s): %s", path,
            ", ".join(f"{r['article_id']}={r['label']}" for r in sample),
        )
    return named


def unnamed_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The error side of name_labels: articles whose non-null label has no class name."""
    _, unknown = corpus_src.name_labels(corpus_src.read_articles(spark, tables_dir),
                                        corpus_src.read_class_names(spark, tables_dir))
    return unknown


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = corpus_src.labelled_articles(corpus_src.read_articles(spark, tables_dir))
    counts = labelled.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("split"))
    names = corpus_src.class_name_of(corpus_src.read_class_names(spark, tables_dir), "label", "class_name")
    return counts.join(names, "label", "left").select(
        "split", "label", "class_name", "n", share.cast("double").alias("share")
    )


def clean_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _distinct(spark, tables_dir).select("article_id", clean_text("description").alias("cleaned"))


def tokenize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    toks = tokenize(clean_text("description"))
    return _distinct(spark, tables_dir).select("article_id", toks.alias("tokens")).withColumn(
        "n_tokens", F.size("tokens").cast("int")
    )


def preprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = clean_text("description")
    return _distinct(spark, tables_dir).select(
        "article_id",
        "split",
        "label",
        F.col("description").alias("raw_description"),
        cleaned.alias("description"),
    ).withColumn("tokens", tokenize("description"))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split assignment (article_id, label, y, split), written as a table."""
    split = split_corpus(spark, tables_dir, columns=[]).select("article_id", "label", "y", "split")
    return write_and_reload(split, scratch_path(spark, "split"))


def epoch_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = train_rows(split_corpus(spark, tables_dir, columns=[]))
    return sampling.epoch_batches(train, epochs=3, batch_size=256, seed=sampling.SPLIT_SEED)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = with_tokens(_distinct(spark, tables_dir))
    return vocab_ops.token_counts(docs)


def fitted_vocab(spark: SparkSession, tables_dir: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """The vocabulary fitted on the train split (not written itself)."""
    return vocab_ops.build_vocab(train_rows(split_tokens(spark, tables_dir)), max_tokens=max_tokens)


def build_vocab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The train vocabulary (token_id, token, freq), written as a table."""
    return write_and_reload(fitted_vocab(spark, tables_dir).coalesce(1), scratch_path(spark, "vocab"))


def encode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = with_tokens(_distinct(spark, tables_dir))
    vocab = stored_vocab(spark, tables_dir, 1)
    return vocab_ops.encode_tokens(docs, vocab, vocab_is_small=vocab_ops.vocab_fits_broadcast(vocab))


def encode_and_pad(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = with_tokens(_distinct(spark, tables_dir)).withColumn("n_tokens", F.size("tokens").cast("int"))
    vocab = stored_vocab(spark, tables_dir, 1)
    enc = vocab_ops.encode_and_pad(docs, vocab, SEQ_LEN, vocab_is_small=vocab_ops.vocab_fits_broadcast(vocab),
                                   keep=["n_tokens"])
    return enc.select("article_id", "ids", "n_tokens")


def featurize_frames(spark: SparkSession, tables_dir: str, max_tokens: int = MAX_TOKENS,
                     length: int = SEQ_LEN) -> tuple[DataFrame, DataFrame]:
    """(vocabulary, features) written as tables: the vocabulary is fitted on train rows
    and reused for dev and test; features are (article_id, split, y, ids)."""
    split = split_tokens(spark, tables_dir).repartition("article_id")
    vocab = write_and_reload(
        vocab_ops.build_vocab(train_rows(split), max_tokens=max_tokens).coalesce(1), scratch_path(spark, "vocab")
    )
    enc = vocab_ops.encode_and_pad(split, vocab, length, vocab_is_small=max_tokens <= vocab_ops.BROADCAST_VOCAB_ROWS,
                                   keep=["split", "y"])
    return vocab, write_and_reload(enc, scratch_path(spark, "features"))


def featurize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return featurize_frames(spark, tables_dir)[1]


def oov_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = split_tokens(spark, tables_dir)
    vocab = vocab_ops.build_vocab(train_rows(split), max_tokens=MAX_TOKENS)
    return vocab_ops.oov_counts(split, vocab, group="split")


def token_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = corpus_src.labelled_articles(corpus_src.read_articles(spark, tables_dir))
    n = F.size(tokenize(clean_text("description")))
    docs = labelled.select("split", "label", n.alias("n"))
    return docs.groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum(F.when(F.col("n") == 0, 1).otherwise(0)).cast("long").alias("n_empty"),
        F.avg("n").alias("mean_tokens"),
        F.max("n").cast("int").alias("max_tokens"),
        F.sum(F.when(F.col("n") > SEQ_LEN, 1).otherwise(0)).cast("long").alias("n_over_128"),
    )


def split_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test articles whose cleaned text also occurs in the train split."""
    docs = _distinct(spark, tables_dir).select(
        "article_id", "split", "label", clean_text("description").alias("cleaned")
    ).where(F.col("cleaned") != "")
    train = docs.where(F.col("split") == "train").groupBy("cleaned").agg(
        F.count(F.lit(1)).alias("n_matches"), F.collect_set("label").alias("train_labels")
    )
    test = docs.where(F.col("split") == "test")
    joined = test.join(train, "cleaned")
    same = F.coalesce(F.array_contains("train_labels", F.col("label")), F.lit(False))
    return joined.select("article_id", "n_matches", same.alias("same_label"))


def conflicting_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = corpus_src.labelled_articles(corpus_src.read_articles(spark, tables_dir))
    docs = labelled.select("article_id", "label", clean_text("description").alias("cleaned")).where(
        F.col("cleaned") != ""
    )
    grouped = docs.groupBy("cleaned").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.sort_array(F.collect_set("label")).alias("labels"),
        F.min("article_id").alias("min_article_id"),
    )
    return grouped.where(F.size("labels") >= 2)


def top_tokens_per_class(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    labelled = corpus_src.labelled_articles(corpus_src.read_articles(spark, tables_dir))
    train = with_tokens(labelled.where(F.col("split") == "train"))
    counts = train.select("label", F.explode("tokens").alias("token")).groupBy("label", "token").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("label").orderBy(F.desc("n"), F.asc("token"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = corpus_src.class_name_of(corpus_src.read_class_names(spark, tables_dir), "label", "class_name")
    return top.join(names, "label", "left").select("label", "class_name", F.col("rank").cast("int"), "token", "n")


def tfidf_frames(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(idf table, weights): L2-normalised TF-IDF over the train vocabulary."""
    split = split_tokens(spark, tables_dir).repartition("article_id")
    vocab = write_and_reload(vocab_ops.build_vocab(train_rows(split), max_tokens=MAX_TOKENS).coalesce(1),
                             scratch_path(spark, "vocab"))
    idf = write_and_reload(idf_table(train_rows(split), vocab).coalesce(1), scratch_path(spark, "idf"))
    return idf, tfidf_weights(split, idf)


def tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tfidf_frames(spark, tables_dir)[1]


def vocab_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vocab_ops.vocab_compare(stored_vocab(spark, tables_dir, 1), fitted_vocab(spark, tables_dir))


def approx_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens that make up a thousandth of all occurrences or more, with estimated counts.

    The sketch tracks a million tokens, which keeps its error below 0.2% of such a count.
    """
    tokens = with_tokens(_distinct(spark, tables_dir)).select(F.explode("tokens").alias("token"))
    found = tokens.agg(F.expr("approx_top_k(token, 1200, 1000000)").alias("top"), F.count("token").alias("total"))
    return found.select("total", F.inline("top")).where(F.col("count") >= 0.00095 * F.col("total")).select(
        F.col("item").alias("token"), F.col("count").alias("n_est"))


def approx_distinct_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = with_tokens(_distinct(spark, tables_dir))
    exploded = docs.select("split", F.explode_outer("tokens").alias("token"))
    return exploded.groupBy("split").agg(F.approx_count_distinct("token", rsd=0.005).cast("long").alias("n_distinct_est"))


def approx_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _distinct(spark, tables_dir).select("split", F.size(tokenize(clean_text("description"))).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], 10000)
    agg = docs.groupBy("split").agg(F.count(F.lit(1)).alias("n_docs"), q.alias("q"))
    return agg.select(
        "split", "n_docs",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def source_label_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publishing source: labelled articles, articles per class and the share of the
    most common class, to spot feeds whose labels lean to one topic."""
    labelled = corpus_src.labelled_articles(corpus_src.read_articles(spark, tables_dir))
    per_class = labelled.groupBy("source").pivot("label", [1, 2, 3, 4]).agg(F.count(F.lit(1)))
    per_class = per_class.select("source", *[F.coalesce(F.col(str(c)), F.lit(0)).alias(f"n_label_{c}") for c in (1, 2, 3, 4)])
    total = sum(F.col(f"n_label_{c}") for c in (1, 2, 3, 4))
    top = F.greatest(*[F.col(f"n_label_{c}") for c in (1, 2, 3, 4)])
    return per_class.withColumn("n", total).withColumn("top_share", (top / F.col("n")).cast("double"))


def duplicate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles whose cleaned texts are equal, with their labels and splits, to audit leakage and
    label noise together. Texts are compared by digest, so that none is shuffled to find them."""
    cleaned = clean_text("description")
    rows = _distinct(spark, tables_dir).where(cleaned != "").select(
        "article_id", "split", "label", F.sha2(cleaned.cast("binary"), 256).alias("digest"))
    rows = write_and_reload(rows, scratch_path(spark, "digests"))
    has = lambda split: F.coalesce(F.bool_or(F.col("split") == split), F.lit(False))
    known = F.when(corpus_src.valid_label(), F.col("label"))
    clusters = rows.groupBy("digest").agg(
        F.min("article_id").alias("cluster_id"), F.count(F.lit(1)).alias("n_articles"),
        (has("train") & has("test")).alias("crosses_splits"),
        F.coalesce(F.min(known) < F.max(known), F.lit(False)).alias("conflicting"),
    ).where("n_articles > 1")
    return join_checked(rows, clusters, "digest").select(
        "cluster_id", "article_id", "split", "label", "n_articles", "crosses_splits", "conflicting")


def source_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and month, how far the tokens lie from those of the train split (0 alike, 1 disjoint),
    to find feeds whose text changes."""
    train = train_rows(split_corpus(spark, tables_dir)).select("article_id", F.lit(True).alias("in_train"))
    month = F.trunc(F.to_date("published_at"), "month")
    docs = with_tokens(_distinct(spark, tables_dir)).join(train, "article_id", "left").select(
        "article_id", "source", month.alias("month"), "in_train", "tokens")
    docs = write_and_reload(docs, scratch_path(spark, "tokens"))
    vocab = write_and_reload(vocab_ops.build_vocab(docs.where("in_train"), max_tokens=MAX_TOKENS).coalesce(1),
                             scratch_path(spark, "vocab"))
    return drift.token_drift(docs.where("month is not null"), docs.where("in_train"), vocab, ["source", "month"])
