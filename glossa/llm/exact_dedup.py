"""Exact duplicates by hash partitioning, as in a Grace hash join.

Records are dealt to spill files by a hash of their content. A task reads one bucket of them and
keeps each distinct content once in an open-addressing table (a Python dict, whose lookups
compare the complete bytes). Records that a full table can't take are passed on and dealt again
by another hash, until every bucket has fitted its table. Before the first deal each task groups
its own rows, so that a text with very many copies reaches its bucket as a few records.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import ceil

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glossa.llm.rows import known_id, one_row_each, written
from glossa.session import read_table

#: White space that doesn't count when texts are compared.
IGNORED = " \t\n\v\f\r"
TABLE_BYTES = 64 << 20
_SLICE_BYTES = 8 << 20

_GATHERED = "doc_id long, id long, part long, content binary, chars long, best long, n long"
_MATCHED = "part long, keep_id long, group_size long, sha string, content binary, chars long, best long, n long"


def _batches(rows: Iterator[tuple], schema: pa.Schema, size_of) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + size_of(row)
        if size >= _SLICE_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in ddl.split(", "))])


def _gather(table_bytes: int):
    """Groups the rows of one task: a record for each row, and one with the content for each group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            table: dict[bytes, list] = {}
            part, held = TaskContext.get().partitionId() << 33, 0
            for batch in batches:
                for doc_id, key, chars, content in zip(*(c.to_pylist() for c in batch.columns)):
                    group = table.get(content)
                    if group is None:
                        group = table[content] = [part, chars, key, 0]
                        part += 1
                        held += len(content)
                    elif (-chars, key) < (-group[1], group[2]):
                        group[1:3] = chars, key
                    group[3] += 1
                    yield doc_id, key, group[0], None, None, None, None
                    if held > table_bytes:
                        yield from ((None, None, g[0], c, *g[1:]) for c, g in table.items())
                        table, held = {}, 0
            yield from ((None, None, g[0], c, *g[1:]) for c, g in table.items())

        yield from _batches(rows(), _arrow(_GATHERED), lambda r: len(r[3] or b""))

    return run


def _match(table_bytes: int):
    """Groups the records of one bucket; those that the full table can't take leave as they came."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            table: dict[bytes, list] = {}
            held = 0
            for batch in batches:
                for part, content, chars, best, n in zip(*(c.to_pylist() for c in batch.columns)):
                    group = table.get(content)
                    if group is None:
                        if held and held + len(content) > table_bytes:
                            yield part, None, None, None, content, chars, best, n
                            continue
                        group = table[content] = [chars, best, 0, []]
                        held += len(content)
                    elif (-chars, best) < (-group[0], group[1]):
                        group[:2] = chars, best
                    group[2] += n
                    group[3].append(part)
            for content, (_, best, n, parts) in table.items():
                digest = sha256(content).hexdigest()
                yield from ((part, best, n, digest, None, None, None, None) for part in parts)

        yield from _batches(rows(), _arrow(_MATCHED), lambda r: len(r[4] or b""))

    return run


def _buckets(left: DataFrame, table_bytes: int) -> int:
    """So many buckets that each fills half a table on average; most records then need one round at any size.

    Characters stand for bytes here, so that no content is read to count them.
    """
    size = left.agg(F.sum("chars")).first()[0] or 0
    return max(int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(2 * size / table_bytes))


def exact_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """One row for each row of `docs`: doc_id, keep_id, group_size, kept, text_sha256, id.

    Texts are equal when they are identical without white space; null counts as empty, and all
    empty texts are equal. Of equal texts the longest original stays, then the smallest id. Rows
    that repeat an id within a group are counted one by one and share its flags. A row without an
    id gets the stand-in `id` of `rows.known_id`; for all others `id` equals doc_id.
    `table_bytes` bounds the distinct content that a task holds.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    records = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), known_id(doc_id, text).alias("id"),
        F.length(whole).cast("long").alias("chars"), F.translate(whole, IGNORED, "").cast("binary").alias("content"))
    gathered = written(records.mapInArrow(_gather(table_bytes), _GATHERED), "records")
    left = gathered.where("n is not null").select("part", "content", "chars", "best", "n")
    matched, level = None, 0
    while True:
        bucket = left.repartition(_buckets(left, table_bytes), F.xxhash64("content", F.lit(level)))
        out = written(bucket.mapInArrow(_match(table_bytes), _MATCHED), f"bucket-{level}")
        done = out.where("n is null").select("part", "keep_id", "group_size", "sha")
        matched = done if matched is None else matched.unionByName(done)
        left = out.where("n is not null").select("part", "content", "chars", "best", "n")
        if left.isEmpty():
            break
        level += 1
    members = gathered.where("n is null").select("doc_id", "id", "part")
    return members.join(matched, "part").select(
        "doc_id", "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"),
        F.col("sha").alias("text_sha256"), "id")


def exact_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without exact copies; of each group of equal texts one row stays."""
    found = written(exact_duplicates(docs), "copies")
    content = F.translate(F.coalesce(F.col("text"), F.lit("")), IGNORED, "")
    keys = ["id", "text_sha256"]
    return one_row_each(docs, [known_id(), F.sha2(content.cast("binary"), 256)],
                        found.where("not kept").select(*keys).distinct(), found.where("kept").select(*keys))
