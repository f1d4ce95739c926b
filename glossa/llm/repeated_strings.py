"""Bytes covered by long strings that occur more than once, in the same text or in different ones.

A string repeats if all its grams do, so most texts are settled by a few of them. Each string of
`length` bytes has an anchor: the gram in it with the smallest hash, which equal strings share. The strings
around one anchor form a stretch of text. Stretches that are equal as a whole repeat as a whole.
Only where an anchor has stretches that differ, mostly at the edges of a copied passage, must the strings themselves be told apart.

That is done by bucket-pointer refinement, as for a suffix array. Positions start in a bucket for each
gram. Sorting by the own bucket and the bucket one gram further on gives the buckets of strings twice as
long, and sorting those again gives the strings of full length. Positions alone in their bucket drop out.
Anchors with very many stretches are dealt to several tasks, which then compare what each found alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glossa.llm.rows import known_id, written
from glossa.llm.shingles import mix
from glossa.session import read_table

LENGTH = 200
#: Bytes that are hashed at once; longer texts are read in pieces that overlap.
PIECE = 1 << 20
#: Stretches of one anchor that are refined in one task.
GROUP = 4096

_STRETCH = "anchor long, id long, text_key long, gram long, whole long, n long, first int, last int, end int"
_CUT = "gram long, part int, id long, text_key long, first int, text binary"
_FOUND = "id long, text_key long, first int, last int, gram long, string long"
_KEPT = "doc_id long, id long, n_bytes long, starts array<long>, ends array<long>, kept binary"
_FACTOR = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd factor and of its inverse, modulo 2^64."""
    out = []
    for factor in (_FACTOR, pow(_FACTOR, -1, 1 << 64)):
        power = np.full(n, factor, np.uint64)
        power[0] = 1
        out.append(np.multiply.accumulate(power))
    return out[0], out[1]


class Hashes:
    """Hashes of any substring of `data`, each in constant time: a polynomial over random values of the bytes."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(12, len(data).bit_length())
        self.up, down = _powers(size)
        value = mix(np.arange(1, 257, dtype=np.uint64))[data]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value * down[: len(data)], dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.up[start])

    def grams(self, size: int) -> np.ndarray:
        """The hash of the gram at each position."""
        n = max(0, len(self.sums) - size)
        return mix((self.sums[size:] - self.sums[:n]) * self.up[:n])


def first_least(values: np.ndarray, span: int) -> np.ndarray:
    """For each i, the place of the first smallest of values[i : i + span]."""
    place, width = np.arange(len(values)), 1
    while width < span:
        step = min(width, span - width)
        left, right = place[:-step], place[step:]
        place = np.where(values[right] < values[left], right, left)
        width += step
    return place


def _pieces(batches: Iterator[pa.RecordBatch], length: int, piece: int) -> Iterator[tuple[list[tuple], bytes, np.ndarray]]:
    """Texts joined to about `piece` bytes: ((id, text_key, offset) of each, the bytes, where each ends)."""
    held, size = [], 0

    def joined() -> tuple[list[tuple], bytes, np.ndarray]:
        return [x[:3] for x in held], b"".join([x[3] for x in held]), np.cumsum([len(x[3]) for x in held])

    for batch in batches:
        for doc, key, text in zip(*batch.columns):
            whole = text.as_buffer()
            for at in range(0, len(whole) - length + 1, piece):
                held.append((doc.as_py(), key.as_py(), at, whole[at : at + piece + length - 1].to_pybytes()))
                size += len(held[-1][3])
                if size >= piece:
                    yield joined()
                    held, size = [], 0
    if held:
        yield joined()


def _stretches(length: int, piece: int):
    """The anchors of each text: the window starts `first` to `last` that share one, and hashes of gram and stretch.

    An anchor whose stretch just follows an equal one, as in a run of one letter, is counted with it; `end` is the last start of all.
    """
    gram = length // 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for docs, data, ends in _pieces(batches, length, piece):
            hashes = Hashes(np.frombuffer(data, np.uint8))
            grams = hashes.grams(gram)
            anchor = first_least(grams, length - gram + 1)
            begins = np.concatenate([[0], ends[:-1]])
            owner = np.repeat(np.arange(len(docs)), ends - begins - length + 1)
            start = np.arange(len(owner)) + owner * (length - 1)
            anchor = anchor[start]
            first = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(owner, prepend=-1))
            last = np.append(first[1:], len(start))[: len(first)] - 1
            owner, anchor, first, last = owner[first], anchor[first], start[first], start[last]
            whole = mix(hashes.of(first, last + length) + ((last - first) << 32 | anchor - first).astype(np.uint64))
            same = (np.diff(owner, prepend=-1) == 0) & (np.diff(whole.view(np.int64), prepend=0) == 0)
            kept = np.flatnonzero(~same)
            n = np.diff(np.append(kept, len(whole)))
            end, owner, anchor, first, last, whole = last[kept + n - 1], *(x[kept] for x in (owner, anchor, first, last, whole))
            ids, keys, offsets = (np.array(x, np.int64)[owner] for x in zip(*docs))
            offsets = offsets - begins[owner]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (np.arange(number, number + len(kept)), ids, keys, grams[anchor].view(np.int64), whole.view(np.int64), n,
                                       *((x + offsets).astype(np.int32) for x in (first, last, end)))],
                names=[x.split()[0] for x in _STRETCH.split(", ")])
            number += len(kept)

    return run


def _cut(length: int, piece: int):
    """The bytes of the stretches to compare: their text has them as lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in _CUT.split(", ")]
        for batch in batches:
            held, size = [], 0
            for doc, key, text, stretches in zip(*batch.columns):
                doc, key, whole = doc.as_py(), key.as_py(), text.as_buffer()
                for x in stretches.as_py():
                    held.append((x["gram"], x["part"], doc, key, x["first"], whole[x["first"] : x["last"] + length].to_pybytes()))
                    size += len(held[-1][5])
                    if size >= piece:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), _CUT_TYPES)], names=names)
                        held, size = [], 0
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), _CUT_TYPES)], names=names)

    return run


_CUT_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]


def refined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """New bucket numbers for strings twice as long, from the buckets of their halves."""
    return np.unique(left * (int(right.max(initial=0)) + 1) + right, return_inverse=True)[1]


def string_buckets(data: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """A bucket for each start, the same for equal strings of the same group; -1 for one that is surely alone."""
    gram, bucket = length // 4, np.full(len(starts), -1)
    grams = np.unique(Hashes(data).grams(gram), return_inverse=True)[1]
    places = np.unique(np.concatenate([starts, starts + 2 * gram]))
    live = np.bincount(grams)[grams] > 1
    places = places[live[places] & live[places + gram]]
    double = np.full(len(grams), -1)
    double[places] = refined(grams[places], grams[places + gram])
    open_ = np.flatnonzero((double[starts] >= 0) & (double[starts + 2 * gram] >= 0))
    bucket[open_] = refined(refined(double[starts[open_]], double[starts[open_] + 2 * gram]), group[open_])
    return bucket


def _refine(length: int, piece: int):
    """Window starts of repeated strings; of anchors dealt to several tasks also the other strings, by hash."""

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join([r[5] for r in rows]), np.uint8)
        sizes = np.array([len(r[5]) for r in rows])
        windows = sizes - length + 1
        owner = np.repeat(np.arange(len(rows)), windows)
        starts = np.arange(len(owner)) + owner * (length - 1)
        gram, part, doc, key, first = (np.array(x, np.int64) for x in list(zip(*rows))[:5])
        bucket = string_buckets(data, starts, np.unique(gram, return_inverse=True)[1][owner], length)
        times = np.bincount(bucket + 1)
        times[0] = 1
        repeated = times[bucket + 1] > 1
        place = starts - (np.cumsum(sizes) - sizes)[owner] + first[owner]
        begin = repeated & ~((np.concatenate([[False], repeated[:-1]])) & (np.diff(owner, prepend=-1) == 0))
        end = repeated & ~((np.concatenate([repeated[1:], [False]])) & (np.diff(owner, append=-1) == 0))
        begin, end = np.flatnonzero(begin), np.flatnonzero(end)
        # One of each bucket stands for it where other tasks have strings of the same anchor.
        alone = ~repeated
        alone[np.unique(bucket, return_index=True)[1]] = True
        alone = np.flatnonzero(alone & (part[owner] >= 0))
        strings = Hashes(data).of(starts[alone], starts[alone] + length).view(np.int64)
        at = owner[np.concatenate([begin, alone])]
        columns = [doc[at], key[at], place[np.concatenate([begin, alone])].astype(np.int32), place[np.concatenate([end, alone])].astype(np.int32), gram[at]]
        strings = pa.concat_arrays([pa.nulls(len(begin), pa.int64()), pa.array(strings)])
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), strings], names=[x.split()[0] for x in _FOUND.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                for row in zip(*(c.to_pylist() for c in batch.slice(at, 1024).columns)):
                    if size >= piece and row[:2] != held[-1][:2]:
                        yield compare(held)
                        held, size = [], 0
                    held.append(row)
                    size += len(row[5])
        if held:
            yield compare(held)

    return run


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch, rows = whole.slice(at, 256), []
                for text, found in zip(batch.column(2), batch.column(3)):
                    text, found = text.as_buffer(), found.values
                    starts = ends = np.zeros(0, np.int64)
                    if found is not None and len(found):
                        first, last = (found.field(i).to_numpy().astype(np.int64) for i in (0, 1))
                        order = np.argsort(first, kind="stable")
                        first, reach = first[order], np.maximum.accumulate(last[order] + length)
                        new = np.flatnonzero(np.concatenate([[True], first[1:] > reach[:-1]]))
                        starts, ends = first[new], reach[np.append(new[1:], len(first)) - 1]
                    kept = b"".join([text[a:b].to_pybytes() for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)])])
                    rows.append((len(text), starts, ends, kept))
                kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], *(pa.array(c, t) for c, t in zip(zip(*rows), kinds))],
                                                 names=[x.split()[0] for x in _KEPT.split(", ")])

    return run


def without_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH,
                             piece: int = PIECE, group: int = GROUP) -> DataFrame:
    """One row for each row of `docs`: doc_id, n_bytes, starts and ends of the removed runs, kept (the bytes left), id.

    A byte goes if a string of `length` bytes (a multiple of 4) around it also starts anywhere else,
    in this or another row, overlaps included. All copies lose it. Texts are read as UTF-8, and what is left may
    cut a character. Null texts count as empty. A row without an id gets the stand-in `id` of `rows.known_id`. Rows that repeat
    are copies of each other. `piece` and `group` bound what a task holds; results don't depend on them.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), known_id(doc_id, text).alias("id"), F.xxhash64(text).alias("text_key"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    own, texts = ["id", "text_key"], rows.select("id", "text_key", "text").where(F.length("text") >= length)
    stretches = written(texts.mapInArrow(_stretches(length, piece), _STRETCH), "stretches")
    kinds = written(stretches.groupBy("gram", "whole").agg(F.sum("n").alias("copies"), F.min("anchor").alias("speaker")), "kinds")
    crowded = kinds.groupBy("gram").agg(F.count("whole").alias("kinds"), F.sum("copies").alias("all")).where("all > 1").drop("all")
    shared = written(stretches.join(kinds.join(crowded, "gram"), ["gram", "whole"]), "shared")
    settled = shared.where("copies > 1").select(*own, "first", F.col("end").alias("last"))
    part = F.when(F.col("kinds") > group, F.pmod("whole", F.ceil(F.col("kinds") / group))).otherwise(-1).cast("int")
    open_ = shared.where("kinds > 1 and (copies = 1 or anchor = speaker)").groupBy(*own).agg(
        F.collect_list(F.struct("gram", part.alias("part"), "first", "last")).alias("stretches"))
    cut = texts.join(open_, own).select(*own, "text", "stretches").mapInArrow(_cut(length, piece), _CUT)
    compared = written(cut.repartition("gram", "part").sortWithinPartitions("gram", "part").mapInArrow(_refine(length, piece), _FOUND), "compared")
    dealt = compared.where("string is not null")
    again = dealt.groupBy("gram", "string").count().where("count > 1").drop("count")
    place = [*own, "first", "last"]
    found = settled.unionByName(compared.where("string is null").select(*place)).unionByName(dealt.join(again, ["gram", "string"]).select(*place))
    runs = found.groupBy(*own).agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    return rows.join(runs, own, "left").select("doc_id", "id", "text", "runs").mapInArrow(_remove(length), _KEPT)


def repeated_string_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document also stands elsewhere, and a digest of what is left."""
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda a, b: a + b)
    return without_repeated_strings(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
