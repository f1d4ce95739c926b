"""Document quality and toxicity from text evidence and the record of the document's site.

A small classifier, fitted on labelled documents, turns each text into evidence: how much more
likely the text is for a good (or toxic) document than for any other. A document's host, and the
path below it, tell how many good documents to expect there. Those rates are estimated by
hierarchical empirical Bayes: a path is shrunk toward its host and a host toward the whole
corpus, the more the fewer documents it has, by a strength that the spread between sites decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glossa.llm.rows import known_id, without, written
from glossa.llm.shingles import binary_values
from glossa.session import join_checked, read_table

#: The classifier is fitted on so many labelled documents at most, chosen by a hash of the id.
SAMPLE_DOCS = 20_000
#: A telling word occurs in this share of the sample's toxic documents, and this many times as often as elsewhere.
WORD_SHARE = 0.01
WORD_LIFT = 8.0
#: A longer word's first bytes are its stem.
STEM_BYTES = 6

#: Byte classes: 0 other, 1 lower case, 2 upper case, 3 digit, 4 white space, 5 mark, 6 beyond ASCII.
_CLASS = np.zeros(256, np.uint8)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 1, 2, 3, 6
_CLASS[[9, 10, 11, 12, 13, 32]] = 4
_CLASS[[i for i in range(33, 127) if not chr(i).isalnum()]] = 5
_TO_SPACE = bytes(32 if _CLASS[i] == 5 else i for i in range(256))

_SCORED = "doc_id long, id long, text_key long, host string, path string, features array<double>"


def _terms(text: bytes) -> tuple[list[bytes], set[bytes], set[bytes]]:
    """A text's words, the distinct ones, and those with their stems, which stand for a word's other forms."""
    words = text.lower().translate(_TO_SPACE).split()
    distinct = set(words)
    return words, distinct, distinct | {w[:STEM_BYTES] + b"*" for w in distinct if len(w) > STEM_BYTES}


def text_features(column: pa.Array, telling: dict[bytes, float]) -> np.ndarray:
    """Per text: shares of character classes, repetition, length and telling words.

    Shares are taken with a few imagined ordinary characters or words added, so that short texts stay near the middle.
    """
    data, offsets = binary_values(column)
    kinds = _CLASS[data]
    rows = []
    for text, a, b in zip(column.to_pylist(), offsets[:-1], offsets[1:]):
        count = np.bincount(kinds[a:b], minlength=7)
        words, distinct, terms = _terms(text)
        same = sum(map(bytes.__eq__, words, words[1:]))
        weights = [telling[w] for w in telling.keys() & terms]
        n, m = len(words), b - a
        rows.append((
            (count[2] + 2) / (m + 100), (count[5] + 3) / (m + 100), (count[3] + 1) / (m + 100), same / (n + 20),
            (len(distinct) + 16) / (n + 20), np.log1p(n), max(weights, default=0.0), min(sum(weights), 20.0)))
    return np.array(rows, float).reshape(-1, 8)


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words and stems of each text, with its label."""
    for batch in batches:
        for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
            words = list(_terms(text)[2])
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array([toxic] * len(words), pa.int64())],
                                             names=["word", "toxic"])


def _features(telling: dict[bytes, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                found = pa.array(list(text_features(batch.column(5), telling)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:5], found], names=[x.split()[0] for x in _SCORED.split(", ")])

    return run


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression on raw features, the constant last, by Newton's method."""
    mean, scale = x.mean(0), x.std(0) + 1e-9
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    w = np.zeros(z.shape[1])
    penalty = np.diag([ridge] * x.shape[1] + [1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + penalty, z.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    w[:-1] /= scale
    w[-1] -= w[:-1] @ mean
    return w


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _sigmoid(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def _strength(sites: DataFrame, good: str, rate: float) -> float:
    """How many documents the prior counts for: from the spread of the sites' rates beyond chance."""
    n, share = F.col("n"), F.col(good) / F.col("n")
    spread, total, groups = sites.agg(F.sum(n * (share - rate) ** 2), F.sum(n), F.count(n)).first()
    if not total or groups < 2:
        return 1e6
    chance = rate * (1 - rate) * groups / total
    return float(np.clip(rate * (1 - rate) / max(spread / total - chance, 1e-9) - 1, 1, 1e6))


def site_posteriors(scored: DataFrame, rates: dict[str, float]) -> DataFrame:
    """Per (host, path): documents, and for each label the expected number and the shrunk rate of the host."""
    names = list(rates)
    paths = written(scored.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in names]), "paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in names])
    for c in names:
        a = _strength(hosts, c, rates[c])
        hosts = hosts.withColumn(f"{c}_host", (F.col(c) + a * rates[c]) / (F.col("n") + a))
        paths = paths.withColumn(f"{c}_strength", F.lit(_strength(paths, c, rates[c])))
    return paths.join(hosts.select("host", *[f"{c}_host" for c in names]), "host")


def assess(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source", path: str = "lang",
    sample_docs: int = SAMPLE_DOCS,
) -> DataFrame:
    """One row for each row of `docs`: doc_id, p_good, p_toxic, kept, host_good, id, text_key.

    `labels` has doc_id, quality and toxic (0 or 1). A document labelled more than once counts as
    toxic or bad if any row says so; unlabelled and null rows are left out. Rejected are documents
    that are more likely bad than good or more likely toxic than not; without labels all stay.
    A null host or path is a site of its own. Null texts count as empty. A row without an id gets
    the stand-in `id` of `rows.known_id`; `text_key` tells the rows of a repeated id apart.
    """
    site = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (host, path)]
    texts = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), known_id(doc_id, text).alias("id"),
        F.xxhash64(F.col(text), *site).alias("text_key"), site[0].alias("host"), site[1].alias("path"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    labels = labels.where("doc_id is not null and quality is not null and toxic is not null").groupBy(
        F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").cast("long").alias("quality"), F.max("toxic").cast("long").alias("toxic"))
    sample = written(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs), "sample")
    n, toxic = sample.agg(F.count("toxic"), F.sum("toxic")).first()
    toxic = toxic or 0
    telling = {}
    if toxic:
        words = texts.join(F.broadcast(sample), "doc_id").select("text", "toxic").mapInArrow(_words, "word binary, toxic long")
        seen = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("toxic").alias("n"))
        lift = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("n") - F.col("toxic") + 0.5) / (n - toxic + 1))
        rows = seen.where((F.col("toxic") >= max(3, WORD_SHARE * toxic)) & (lift >= WORD_LIFT)).select("word", F.log(lift))
        telling = {bytes(w): x for w, x in rows.collect()}  # at most a hundred for each word of a toxic document
    scored = written(texts.mapInArrow(_features(telling), _SCORED), "features")
    fitted = scored.join(F.broadcast(sample), "doc_id").select("features", "quality", "toxic").toPandas()
    names, rates = {"good": "quality", "toxic": "toxic"}, {}
    for name, label in names.items():
        y = fitted[label].to_numpy(float)
        rates[name] = (y.sum() + 0.5) / (len(y) + 1)
        if len(set(y)) == 2:
            weights = fit_logistic(np.array(fitted.features.tolist()), y)
            total = F.lit(float(weights[-1]))
            for i, w in enumerate(weights[:-1]):
                total = total + F.col("features")[i] * float(w)
            evidence = total - float(np.log(rates[name] / (1 - rates[name])))
        else:
            evidence = F.lit(0.0)
        scored = scored.withColumn(f"{name}_evidence", evidence).withColumn(
            name, _sigmoid(evidence + float(np.log(rates[name] / (1 - rates[name])))))
    sites = written(site_posteriors(scored, rates), "sites").withColumnsRenamed({c: f"site_{c}" for c in ["n", *rates]})
    judged = join_checked(scored, sites, ["host", "path"], max_rows=200_000)
    for name in rates:
        # The document's own score is taken out of its site's record.
        others = (F.col(f"site_{name}") - F.col(name) + F.col(f"{name}_strength") * F.col(f"{name}_host")) / (
            F.col("site_n") - 1 + F.col(f"{name}_strength"))
        judged = judged.withColumn(f"p_{name}", _sigmoid(F.col(f"{name}_evidence") + _logit(others)))
    fine = F.lit(True) if not n else (F.col("p_good") >= 0.5) & (F.col("p_toxic") <= 0.5)
    return judged.select("doc_id", "p_good", "p_toxic", fine.alias("kept"), F.col("good_host").alias("host_good"), "id", "text_key")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its probabilities of being good and toxic, and whether it stays."""
    return assess(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier doesn't reject."""
    rejected = written(assess(docs, labels).where("not kept").select("id", "text_key").distinct(), "rejected")
    site = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("source", "lang")]
    return without(docs, [known_id(), F.xxhash64(F.col("text"), *site)], rejected)
