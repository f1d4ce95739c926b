"""Passages that repeat across documents, removed from all but the earliest.

Hashes of runs of lines find the documents that overlap. From each line on, and up to each line, the
shortest run with enough words is hashed. These runs cover every line of every passage, and each
points to the earliest document that has it, so that one that a third of all documents share still
costs only one pair for each of them. Each pair is aligned by patience diff: lines that occur
once in both are matched in the longest common order, and the gaps between them are treated alike.
Aligned blocks of enough words are deleted from the later document. Passages that stand in another
order, or repeat, are then aligned one by one, where their shared runs of lines lie. A passage's
earliest copy always stays.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glossa.llm.rows import known_id, written
from glossa.llm.shingles import mix
from glossa.session import read_table

#: Aligned blocks with fewer words stay: short lines repeat by chance.
LEAST_WORDS = 12

_CUT = "id long, text_key long, removed array<int>"


def patience_diff(a: list, b: list) -> list[tuple[int, int]]:
    """Pairs (i, j) with a[i] == b[j], ascending in both: common ends, then unique common items in longest order, then the gaps between."""
    matches, open_ = [], [(0, len(a), 0, len(b))]
    while open_:
        a0, a1, b0, b1 = open_.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matches.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matches.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        times_a, times_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        where = {a[i]: i for i in range(a0, a1) if times_a[a[i]] == 1}
        unique = [(where[b[j]], j) for j in range(b0, b1) if times_b[b[j]] == 1 and b[j] in where]
        if not unique:  # only lines that repeat: the first of each stands for it
            where, first = ({x[k]: k for k in range(end - 1, start - 1, -1)} for x, start, end in ((a, a0, a1), (b, b0, b1)))
            unique = sorted(((where[x], j) for x, j in first.items() if x in where), key=lambda p: p[1])
        tops, piles, back = [], [], {}
        for i, j in unique:
            k = bisect_left(tops, i)
            back[i, j] = piles[k - 1] if k else None
            if k == len(tops):
                tops.append(i)
                piles.append((i, j))
            else:
                tops[k], piles[k] = i, (i, j)
        anchor = piles[-1] if piles else None
        end_a, end_b = a1, b1
        while anchor:
            matches.append(anchor)
            open_.append((anchor[0] + 1, end_a, anchor[1] + 1, end_b))
            end_a, end_b = anchor
            anchor = back[anchor]
        if piles:
            open_.append((a0, end_a, b0, end_b))
    return sorted(matches)


def shortest_runs(words: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the shortest runs of at least so many words from each line on and up to each line."""
    total = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    lines = np.arange(len(words))
    end = np.searchsorted(total, total[:-1] + least_words)
    start = np.searchsorted(total, total[1:] - least_words, "right") - 1
    onward, upto = end <= len(words), start >= 0
    upto[upto] = end[start[upto]] != lines[upto] + 1  # the others are there already
    return np.concatenate([lines[onward], start[upto]]), np.concatenate([end[onward], lines[upto] + 1])


def _runs(least_words: int):
    """The hashes of each document's shortest runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                lines, words = (batch.column(i).flatten().to_numpy(zero_copy_only=False) for i in (2, 3))
                doc = np.repeat(np.arange(batch.num_rows), batch.column(2).value_lengths().to_numpy(zero_copy_only=False))
                start, end = shortest_runs(words, least_words)
                inside = doc[start] == doc[end - 1]
                start, end = start[inside], end[inside]
                value, lines = np.zeros(len(start), np.uint64), lines.view(np.uint64)
                for k in range(int((end - start).max(initial=0))):
                    live = np.flatnonzero(start + k < end)
                    value[live] = mix(value[live] + lines[start[live] + k])
                owner = pa.array(doc[start])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), batch.column(1).take(owner), pa.array(value.view(np.int64))],
                                                 names=["id", "text_key", "run"])

    return run


def _moved(earlier: list, later: list, words: list[int], least_words: int, removed: set[int]) -> Iterator[tuple[int, int, int]]:
    """Stretches (start in the earlier document, start and end in the later one) of shared runs that still have a line to remove."""
    size = dict(zip(later, words))
    starts, ends = shortest_runs([size.get(x, least_words) for x in earlier], least_words)
    where = {tuple(earlier[a:b]): int(a) for a, b in zip(starts, ends)}
    found: dict[int, list[int]] = {}  # by distance between the two places: the stretch that may still grow
    for a, b in sorted(zip(*(x.tolist() for x in shortest_runs(words, least_words)))):
        at = where.get(tuple(later[a:b]))
        if at is None or all(j in removed for j in range(a, b)):
            continue
        stretch = found.get(at - a)
        if stretch and a <= stretch[1]:
            stretch[1] = max(b, stretch[1])
            continue
        if stretch:
            yield stretch[0] + at - a, *stretch
        found[at - a] = [a, b]
    for distance, (a, b) in found.items():
        yield a + distance, a, b


def _removed(earlier: list, later: list, words: list[int], least_words: int) -> list[int]:
    """The lines of the later document in aligned blocks of at least so many words.

    The documents are aligned as wholes first. Passages in another order, or repeated, can't be part of that alignment; shared runs
    show where they stand, and each is aligned with its own place in the earlier document.
    """
    removed = set(_blocks(earlier, later, words, least_words))
    for i, a, b in _moved(earlier, later, words, least_words, removed):
        removed |= {a + j for j in _blocks(earlier[i : i + b - a], later[a:b], words[a:b], least_words)}
    return sorted(removed)


def _blocks(earlier: list, later: list, words: list[int], least_words: int) -> list[int]:
    out, block, last = [], [], None
    for i, j in [*patience_diff(earlier, later), (-9, -9)]:
        if last != (i - 1, j - 1):
            if sum(words[k] for k in block) >= least_words:
                out += block
            block = []
        block.append(j)
        last = i, j
    return out


def _align(least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, later, words, earlier = (c.to_pylist() for c in batch.columns)
            cut = [_removed(e, l, w, least_words) for e, l, w in zip(earlier, later, words)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.int64()), pa.array(cut, pa.list_(pa.int32()))],
                                             names=["id", "text_key", "removed"])

    return run


def without_repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS
) -> DataFrame:
    """One row for each row of `docs`: doc_id, n_lines, removed (line numbers from 0) and the text that is left.

    Lines are compared without white space at their ends; blank lines match nothing and stay. A
    null text stays null. "Earlier" means a smaller id. Rows without an id count as the last; rows
    that share an id are told apart by their text, and exact repeats of a row are treated alike.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), known_id(doc_id, text).alias("id"),
                       F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    lines = F.filter(F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line, i: F.struct(
        i.alias("at"), F.btrim(line, F.lit(" \t\r\v\f")).alias("line"))), lambda x: x["line"] != "")
    hashed = written(rows.select("id", "text_key", lines.alias("lines")).select(
        "id", "text_key", F.transform("lines", lambda x: x["at"]).alias("at"),
        F.transform("lines", lambda x: F.xxhash64(x["line"])).alias("lines"),
        F.transform("lines", lambda x: F.regexp_count(x["line"], F.lit(r"\S+"))).alias("words")).dropDuplicates(["id", "text_key"]), "lines")
    own = F.struct("id", "text_key").alias("doc")
    shared = hashed.select("id", "text_key", "lines", "words").mapInArrow(_runs(least_words), "id long, text_key long, run long").select(own, "run")
    owners = shared.groupBy("run").agg(F.count("doc").alias("n"), F.min("doc").alias("owner")).where("n > 1")
    links = shared.join(owners, "run").where("doc != owner").select("doc", "owner").distinct()
    pairs = links.select("doc.*", F.col("owner.id").alias("owner"), F.col("owner.text_key").alias("owner_key"))
    earlier = hashed.select(F.col("id").alias("owner"), F.col("text_key").alias("owner_key"), F.col("lines").alias("earlier"))
    both = pairs.join(hashed.select("id", "text_key", "lines", "words"), ["id", "text_key"]).join(earlier, ["owner", "owner_key"])
    cut = both.select("id", "text_key", "lines", "words", "earlier").mapInArrow(_align(least_words), _CUT).where("size(removed) > 0")
    cut = cut.select("id", "text_key", F.explode("removed").alias("at")).groupBy("id", "text_key").agg(F.collect_set("at").alias("cut"))
    cut = written(cut.join(hashed.select("id", "text_key", "at"), ["id", "text_key"]).select(
        "id", "text_key", F.array_sort(F.transform("cut", lambda i: F.get("at", i))).alias("removed")), "removed")
    texts = rows.join(cut.hint("merge"), ["id", "text_key"], "left").withColumn("whole", F.split("text", "\n"))
    # What stands between one removed line and the next, so that long texts take one pass.
    texts = texts.withColumn("ends", F.concat(F.array(F.lit(-1)), "removed", F.array(F.size("whole"))))
    between = F.transform(F.sequence(F.lit(1), F.size("removed") + 1), lambda k: F.slice(
        "whole", F.get("ends", k - 1) + 2, F.get("ends", k) - F.get("ends", k - 1) - 1))
    left = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(between), "\n"))
    return texts.select("doc_id", F.coalesce(F.size("whole"), F.lit(0)).alias("n_lines"),
                        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"), left.alias("text"))


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return without_repeated_passages(read_table(spark, tables_dir, "documents"))
