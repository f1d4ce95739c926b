"""From raw documents to training batches: each stage works on all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glossa.llm.byte_tokens import read_tokenizer, token_count
from glossa.llm.decontamination import drop_leaking_documents
from glossa.llm.exact_dedup import drop_exact_duplicates
from glossa.llm.near_dedup import drop_near_duplicates
from glossa.llm.packing import packed
from glossa.llm.quality import drop_poor_documents
from glossa.llm.rows import written
from glossa.session import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are neither junk nor toxic."""
    return drop_poor_documents(docs, read_table(spark, tables_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def different_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return drop_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_leaking_documents(docs, read_table(spark, tables_dir, "benchmark"))


def batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' places in the training batches, by the tokens of their texts."""
    return packed(docs, token_count(read_tokenizer()))


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near copies", different_documents),
    ("benchmark passages", clean_documents),
    ("packing", batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table `documents`; each result is written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
