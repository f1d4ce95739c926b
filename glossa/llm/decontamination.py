"""Benchmark passages in training documents, found by spaced seeds.

A spaced seed is a fixed mask over consecutive words: some positions count, the others may hold
any word. Every mask hashes each position of the benchmark items and of the documents, and equal
hashes propose an alignment, even where words between the counting positions were replaced.
Around each hit the aligned words are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glossa.llm.rows import known_id, without, written
from glossa.llm.shingles import sequence_hashes, word_hashes
from glossa.session import read_table

#: Counting positions (1) of each mask.
MASKS = ("11111", "1101011", "1011101", "11010011", "110010101")
#: An overlap has at least so many aligned words (or the whole item), and at least this share equal.
LEAST_WORDS = 12
LEAST_EQUAL = 0.75
#: Benchmark text that is held in memory at once; a larger benchmark is searched in blocks.
BLOCK_BYTES = 16 << 20

_LEAK = "doc_id long, id long, text_key long, item_id long, start long, words long, equal_words long"
_FILTER_BITS = 22
#: Aligned words that are compared at once.
_COMPARED = 1 << 20


class _Index:
    """The seeds of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.ids = np.array([i for i, _ in items], np.int64)
        self.words, self.starts = word_hashes(pa.array([t for _, t in items], pa.binary()))
        owner = np.repeat(np.arange(len(items)), np.diff(self.starts))
        self.masks = []
        for mask in MASKS:
            places = [i for i, bit in enumerate(mask) if bit == "1"]
            seeds = sequence_hashes(self.words, places)
            at = np.flatnonzero(owner[: len(seeds)] == owner[len(mask) - 1 :][: len(seeds)]) if len(seeds) else np.zeros(0, int)
            at = at[np.argsort(seeds[at], kind="stable")]
            seen = np.zeros(1 << _FILTER_BITS, bool)
            seen[seeds[at] >> np.uint64(64 - _FILTER_BITS)] = True
            self.masks.append((places, seeds[at], at, owner[at], seen))

    def alignments(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Distinct (text, item, word of the text where the item would begin) of all seed hits."""
        # An alignment is one number, so that equal ones are found quickly.
        items, longest = len(self.ids), int(np.diff(self.starts).max(initial=0))
        width = longest + len(words) + 1
        found = [np.zeros(0, np.int64)]
        for places, seeds, at, owner, seen in self.masks:
            hashes = sequence_hashes(words, places)
            maybe = np.flatnonzero(seen[hashes >> np.uint64(64 - _FILTER_BITS)])
            low, high = (np.searchsorted(seeds, hashes[maybe], side) for side in ("left", "right"))
            maybe, low, n = maybe[high > low], low[high > low], (high - low)[high > low]
            position = np.repeat(maybe, n)
            seed = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            text = np.searchsorted(starts, position, "right") - 1
            begin = position - (at[seed] - self.starts[owner[seed]])
            found.append(np.unique((text * items + owner[seed]) * width + begin + longest))
        pair, begin = np.divmod(np.unique(np.concatenate(found)), width)
        return self._with_enough_equal(words, starts, np.stack([*np.divmod(pair, max(items, 1)), begin - longest], 1))

    def _with_enough_equal(self, words: np.ndarray, starts: np.ndarray, found: np.ndarray) -> np.ndarray:
        """The alignments with as many equal words as the shortest overlap has.

        A phrase that many items share proposes all of them; most end here, where many are compared at once.
        """
        text, item, begin = found.T
        own = self.starts[item]
        size = self.starts[item + 1] - own
        low = np.maximum(begin, starts[text])
        n = np.minimum(begin + size, starts[text + 1]) - low
        least = np.minimum(LEAST_WORDS, size)
        long_ = np.flatnonzero(n >= least)
        equal, ends, at = np.full(len(found), -1), np.cumsum(n[long_]), 0
        while at < len(long_):
            stop = max(at + 1, int(np.searchsorted(ends, ends[at] - n[long_[at]] + _COMPARED, "right")))
            part = long_[at:stop]
            first = np.cumsum(n[part]) - n[part]
            place = np.arange(n[part].sum()) + np.repeat(low[part] - first, n[part])
            same = words[place] == self.words[place - np.repeat(begin[part] - own[part], n[part])]
            equal[part] = np.add.reduceat(same.astype(np.int64), first)
            at = stop
        return found[equal >= LEAST_EQUAL * least]

    def overlap(self, words: np.ndarray, first: int, last: int, item: int, begin: int) -> tuple[int, int, int] | None:
        """The aligned stretch with the most equal words: where it begins in the text, its words, the equal ones."""
        own = self.words[self.starts[item] : self.starts[item + 1]]
        skip, end = max(0, first - begin), min(len(own), last - begin)
        least = min(LEAST_WORDS, len(own))
        if end - skip < least:
            return None
        equal = own[skip:end] == words[begin + skip : begin + end]
        # A stretch has a share of LEAST_EQUAL when equal words outweigh the others at these weights.
        score = np.concatenate([[0], np.cumsum(np.where(equal, 1 - LEAST_EQUAL, -LEAST_EQUAL))])
        low = np.minimum.accumulate(score)[: len(score) - least]
        gain = score[least:] - low
        stop = int(np.argmax(gain))
        if gain[stop] < -1e-9:
            return None
        a = int(np.argmax(score[: stop + 1] <= low[stop]))
        return begin + skip + a - first, stop + least - a, int(equal[a : stop + least].sum())


def _search(items: list[tuple[int, bytes]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(items)
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                words, starts = word_hashes(batch.column(3))
                best: dict[tuple[int, int], tuple[int, int, int]] = {}
                for text, item, begin in index.alignments(words, starts).tolist():
                    hit = index.overlap(words, starts[text], starts[text + 1], item, begin)
                    if hit and hit[2] > best.get((text, item), (0, 0, 0))[2]:
                        best[text, item] = hit
                if best:
                    rows = pa.array([text for text, _ in best])
                    hits = [pa.array(x, pa.int64()) for x in zip(*best.values())]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(k).take(rows) for k in range(3)]
                        + [pa.array(index.ids[[item for _, item in best]]), *hits],
                        names=[x.split()[0] for x in _LEAK.split(", ")])

    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document and benchmark item (item_id, text) that overlap.

    `start` is the overlap's first word in the document, `words` its length and `equal_words` how
    many of them are the item's own; the longest overlap of a document and an item counts. Items
    and documents without text overlap with nothing, nor do items of fewer than five words. An item of
    fewer than twelve words of which one was replaced may have no seed left and be missed. Rows
    that repeat give repeated results. A document row without an id gets the stand-in `id` of
    `rows.known_id`; `text_key` tells the texts of a repeated id apart.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), known_id(doc_id, text).alias("id"),
                        F.xxhash64(text).alias("text_key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    items = benchmark.where("text is not null and item_id is not null").select(
        F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text")).distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, ceil(size / BLOCK_BYTES))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = texts.mapInArrow(_search([(i, bytes(t)) for i, t in rows]), _LEAK)
        found = part if found is None else found.unionByName(part)
    return found


def benchmark_leak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every overlap of a document with a benchmark item."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark passage."""
    leaks = written(benchmark_leaks(docs, benchmark).select("id", "text_key").distinct(), "leaks")
    return without(docs, [known_id(), F.xxhash64("text")], leaks)
