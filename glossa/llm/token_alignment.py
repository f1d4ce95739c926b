"""Tokens of two tokenizers over the same text, cut into groups where tokens of both end.

All tokens are intervals of bytes. Sorted by their starts, with the running maximum of their ends
beside them, a group breaks wherever a token starts at that maximum: nothing reaches across. Within
a group every pair of tokens whose bytes overlap is a link.

How many documents have a pair of ids linked is counted over the corpus. Each task first numbers the
distinct pairs of a block of documents, so that a pair found everywhere costs one row for each block, and the
counts go back to the blocks the same way.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glossa.llm import byte_tokens
from glossa.llm.byte_tokens import read_tokenizer
from glossa.llm.rows import written
from glossa.session import read_table

#: Bytes of text whose distinct pairs are numbered together; a longer text is a block by itself.
BLOCK_BYTES = 1 << 20

_ALIGNED = "doc_id long, a array<int>, b array<int>, a_sizes array<int>, b_sizes array<int>"
_LINKED = ("block long, row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
           "links binary, times binary, pairs array<long>, n_docs array<int>")
_TOTALS = "row long, n_links long, n_best long, count_sum long"


class _Tokenizers:
    """Ids and their lengths in bytes, for a byte-level tokenizer (a) and a piece model (b)."""

    def __init__(self, definition: str, pieces: bytes):
        self.a = byte_tokens.loaded(definition, added=False)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        self.a_widths, self.b_widths = (np.array([len(x) for x in table]) for table in (self.a.bytes, self.b_bytes))

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text with a space before it; none where either side's bytes differ from the text's."""
        if text:
            spaced = " " + text
            a, b, whole = self.a.encode(spaced), self.b.encode(text), spaced.encode()
            if b"".join([self.b_bytes[x] for x in b]) == whole and b"".join([self.a.bytes[x] for x in a.tolist()]) == whole:
                return a, np.array(b, np.int64)
        return np.zeros(0, np.int64), np.zeros(0, np.int64)


@lru_cache(maxsize=1)
def _loaded(definition: str, pieces: bytes) -> _Tokenizers:
    return _Tokenizers(definition, pieces)


def token_groups(a_widths: np.ndarray, b_widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, for two token sequences over the same bytes."""
    end = np.concatenate([np.cumsum(a_widths), np.cumsum(b_widths)])
    start = end - np.concatenate([a_widths, b_widths])
    order = np.lexsort((np.arange(len(end)) >= len(a_widths), start))
    reach = np.maximum.accumulate(end[order])
    group = np.empty(len(end), np.int64)
    group[order] = np.cumsum(np.concatenate([[False], start[order][1:] >= reach[:-1]])[: len(end)])
    return group[: len(a_widths)], group[len(a_widths) :]


def token_links(a_widths: np.ndarray, b_widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (place in a, place in b) of tokens that share a byte, by place in a, then in b."""
    a_end, b_end = np.cumsum(a_widths), np.cumsum(b_widths)
    first = np.searchsorted(b_end, a_end - a_widths, "right")
    n = np.searchsorted(b_end - b_widths, a_end, "left") - first
    a = np.repeat(np.arange(len(a_end)), n)
    return a, np.arange(len(a)) + np.repeat(first - (np.cumsum(n) - n), n)


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType = pa.int32()) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values, kind))


def _blocks(batch: pa.RecordBatch, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + size, "right")))
        yield batch.slice(at, end - at)
        at = end


def _names(ddl: str) -> list[str]:
    return [x.split()[0] for x in ddl.split(", ")]


def _cut(block: pa.RecordBatch, both: _Tokenizers) -> tuple[list[np.ndarray], pa.RecordBatch]:
    """The ids of each tokenizer in a block of documents, and the documents' groups."""
    ids = [both.encode(text.as_py()) for text in block.column(1)]
    n_a, n_b = (np.array([len(x[k]) for x in ids]) for k in (0, 1))
    a, b = (np.concatenate([x[k] for x in ids]) for k in (0, 1))
    group_a, group_b = token_groups(both.a_widths[a], both.b_widths[b])
    doc = np.repeat(np.arange(block.num_rows), n_a)
    n_groups = np.bincount(doc[np.flatnonzero(np.diff(group_a, prepend=-1))], minlength=block.num_rows)
    return [a, b, doc], pa.RecordBatch.from_arrays(
        [block.column(0), _lists(a, n_a), _lists(b, n_b), _lists(np.bincount(group_a), n_groups), _lists(np.bincount(group_b), n_groups)],
        names=_names(_ALIGNED))


def _align(definition: str, pieces: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _loaded(definition, pieces)
        yield from (_cut(block, both)[1] for batch in batches for block in _blocks(batch))

    return run


def _link(definition: str, pieces: bytes, block_bytes: int):
    """Each document's distinct links, as places in its block's list of pairs, and how often it has them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, row = _loaded(definition, pieces), TaskContext.get().partitionId() << 33
        for block in (b for batch in batches for b in _blocks(batch, block_bytes)):
            (a, b, doc), cut = _cut(block, both)
            one, two = token_links(both.a_widths[a], both.b_widths[b])
            pairs, code = np.unique(a[one] << 32 | b[two], return_inverse=True)
            size = max(1, len(pairs))
            held, times = np.unique(doc[one] * size + code, return_counts=True)
            ends = np.cumsum(np.bincount(held // size, minlength=len(cut)))
            held, times = (held % size).astype("<u4"), times.astype("<u4")
            split = lambda x: pa.array([x[s:e].tobytes() for s, e in zip([0, *ends[:-1]], ends)], pa.binary())
            lengths = [pc.list_value_length(cut.column(k)).cast(pa.int64()) for k in (1, 2, 3)]
            first = [None] * (len(cut) - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(cut), row)), pa.array(np.arange(row, row + len(cut))), cut.column(0), *lengths,
                 groups_sha256(*cut.columns[1:]), split(held), split(times), pa.array([pairs, *first], pa.list_(pa.int64())),
                 pa.array([np.bincount(held, minlength=len(pairs)), *first], pa.list_(pa.int32()))], names=_names(_LINKED))
            row += len(cut)

    return run


def _texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))


def aligned_tokens(docs: DataFrame, tokenizer: str, pieces: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of `docs`: doc_id, a and b (the ids), a_sizes and b_sizes (tokens of each group).

    `tokenizer` is the JSON definition of a byte-level tokenizer, which reads a space before the
    text; `pieces` is a sentencepiece model, which adds that space. A text that is null or empty, or that a
    tokenizer doesn't give back byte for byte, has no tokens. Rows without an id and rows that repeat are
    aligned like all others.
    """
    return _texts(docs, doc_id, text).mapInArrow(_align(tokenizer, pieces), _ALIGNED)


def linked_tokens(docs: DataFrame, tokenizer: str, pieces: bytes, doc_id: str = "doc_id", text: str = "text",
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """What `aligned_tokens` finds, summed up for each row: n_a, n_b, n_groups and groups_sha256.

    `row` tells rows apart. The other columns are for `link_totals`.
    """
    return written(_texts(docs, doc_id, text).mapInArrow(_link(tokenizer, pieces, block_bytes), _LINKED), "linked")


def pair_counts(linked: DataFrame) -> DataFrame:
    """For each pair of ids that is linked anywhere: pair (a's id times 2^32, plus b's), n, the documents that have it, and `best`, if no other b has more with this a."""
    held = linked.where("pairs is not null").select(F.explode(F.arrays_zip("pairs", "n_docs")).alias("x"))
    counts = written(held.groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.n_docs").alias("n")), "pairs")
    a = F.shiftright("pair", 32)
    most = counts.groupBy(a.alias("a")).agg(F.max("n").alias("most"))  # a row for each id of the vocabulary at most
    return counts.join(F.broadcast(most), a == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _totals(rows: pa.Table, counts: pa.Table) -> pa.Table:
    """Adds up the counts of the links of each document of a block."""
    at, n, best = (counts.column(i).to_numpy() for i in (1, 2, 3))
    held, top = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    held[at], top[at] = n, best
    links = [[np.frombuffer(x, "<u4").astype(np.int64) for x in pair] for pair in zip(*(rows.column(i).to_pylist() for i in (2, 3)))]
    return pa.table([rows.column(1), pa.array([int(t.sum()) for _, t in links], pa.int64()), pa.array([int(top[x] @ t) for x, t in links], pa.int64()),
                     pa.array([int(held[x] @ t) for x, t in links], pa.int64())], names=_names(_TOTALS))


def link_totals(linked: DataFrame) -> DataFrame:
    """For each row of `linked_tokens`: row, n_links, n_best (links to a's most frequent partners) and count_sum (their pairs' counts)."""
    places = linked.where("pairs is not null").select(F.col("block").alias("of"), F.posexplode("pairs").alias("at", "pair"))
    counts = places.join(pair_counts(linked), "pair").select("of", "at", "n", "best")
    rows = linked.select("block", "row", "links", "times")
    return rows.groupBy("block").cogroup(counts.groupBy("of")).applyInArrow(_totals, _TOTALS)


@lru_cache(maxsize=1)
def _words(n: int) -> list[bytes]:
    """Each id as a decimal, followed by each of three separators."""
    return [f"{i}{mark}".encode() for i in range(n) for mark in ",|;"]


def groups_sha256(a: pa.Array, b: pa.Array, a_sizes: pa.Array, b_sizes: pa.Array) -> pa.Array:
    """SHA-256 of the groups as `a1,a2|b1;a3|b2,b3`; an empty string for a row without tokens."""
    return pa.array([x for at in range(0, len(a), 128) for x in _digests(*[c.slice(at, 128) for c in (a, b, a_sizes, b_sizes)])], pa.string())


def _digests(a: pa.Array, b: pa.Array, a_sizes: pa.Array, b_sizes: pa.Array) -> list[str]:
    ids = [x.flatten().to_numpy().astype(np.int64) for x in (a, b)]
    sizes = [x.flatten().to_numpy().astype(np.int64) for x in (a_sizes, b_sizes)]
    before = [np.cumsum(s) - s for s in sizes]
    codes = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    for k in (0, 1):
        marked = ids[k] * 3
        marked[before[k] + sizes[k] - 1] += k + 1
        codes[np.arange(len(marked)) + np.repeat(before[1 - k] + (sizes[0] if k else 0), sizes[k])] = marked
    words = _words(1 << max(16, int(max(x.max(initial=1) for x in ids)).bit_length()))
    ends = np.cumsum(a.value_lengths().to_numpy(zero_copy_only=False) + b.value_lengths().to_numpy(zero_copy_only=False))
    out, at = [], 0
    for end in ends.tolist():
        out.append(sha256(b"".join([words[c] for c in codes[at:end].tolist()])[:-1]).hexdigest() if end > at else "")
        at = end
    return out


def read_pieces(tokenizer_dir: str | None = None) -> bytes:
    """The model `piece_bpe_32k.model` in the given folder, or else in the folder `TOKENIZER_DIR`."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def token_alignment_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the two tokenizers cut each document, and how common their linked ids are in the corpus."""
    linked = linked_tokens(read_table(spark, tables_dir, "documents"), read_tokenizer(tokenizer_dir), read_pieces(tokenizer_dir))
    return linked.drop("links", "times", "pairs", "n_docs").join(link_totals(linked), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
