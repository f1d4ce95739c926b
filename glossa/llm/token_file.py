"""Token ids of a corpus in files of Huffman-coded blocks, in ascending order of the document ids.

The format is a folder with two Parquet tables. `code` has the code length of every id, which
determines the canonical codes. `blocks` has about a million ids in each row: the documents'
ids and numbers of tokens, their coded ids, each document beginning at a full byte, and the bit
offset of every 512th token of a document. A block is read without any other, from all its
checkpoints at once. The files of `blocks` are in order, and so are the rows in each.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from glossa.llm import huffman
from glossa.llm.byte_tokens import byte_letters, read_tokenizer
from glossa.llm.rows import known_id, written
from glossa.session import read_table, scratch_path

BLOCK_TOKENS = 1 << 20
#: Tokens of one file of blocks, about.
FILE_TOKENS = 16 << 20
#: Words whose ids a process remembers.
KNOWN_WORDS = 1_000_000

_OTHER_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")

_CODED = "part int, id long, doc_id long, n_tokens long, coded binary, checkpoints array<int>"
_BLOCK = "part int, block int, start long, ids array<long>, doc_ids array<long>, n_tokens array<long>, sizes array<long>, checkpoints array<long>, coded binary"
_TOKENS = "doc_id long, id long, start long, ids binary"


_LETTERS = byte_letters()


class _Words(dict):
    """The ids of words as bytes of 32-bit integers; the tokenizer sees each word with what stands before it.

    A word of Latin letters is one unit to the tokenizer, and goes straight to its merge model; so
    does one before a closing mark.
    """

    def __init__(self, tokenizer: Tokenizer, before: str):
        super().__init__()
        self.model, self.before = tokenizer.model, before
        self.encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        self.added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.marks = {c: self._bytes(self.encode(c)) for c in ".,;:!?"}

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and max(word) < "\u0250":
            unit = (self.before + word).encode().decode("latin-1").translate(_LETTERS)
            ids = self._bytes([t.id for t in self.model.tokenize(unit)])
        elif word[-1:] in self.marks and word[:-1].isalpha() and max(word) < "\u0250":
            ids = self[word[:-1]] + self.marks[word[-1]]
        else:
            ids = self._bytes(self.encode(self.before + word))
        if len(self) < KNOWN_WORDS:
            self[word] = ids
        return ids


_LOADED: dict[str, tuple[_Words, _Words]] = {}


def _loaded(definition: str) -> tuple[_Words, _Words]:
    """The words of a tokenizer, kept from one task of a process to the next."""
    if definition not in _LOADED:
        tokenizer = Tokenizer.from_str(definition)
        _LOADED.clear()
        _LOADED[definition] = _Words(tokenizer, " "), _Words(tokenizer, "")
    return _LOADED[definition]


def token_ids(text: str, inner: _Words, first: _Words) -> bytes:
    """The ids of a text.

    A byte-level tokenizer never joins characters across a single space or line feed between two
    others, so a text can be encoded word by word, and words that were seen before needn't be encoded again.
    Texts with a token that was added to the vocabulary, such as an end mark, are encoded whole.
    """
    if any(token in text for token in first.added):
        return array("I", first.encode(text)).tobytes()
    if len(text.split()) <= text.count(" ") + text.count("\n") or any(c in text for c in _OTHER_SPACES):
        words = _BETWEEN_WORDS.split(text)
        return first[words[0]] + b"".join([inner[w] for w in words[1:]])
    out = []
    for i, line in enumerate(text.split("\n")):
        if i:
            out.append(first["\n"])
        words = line.split(" ")
        out.append(first[words[0]] if words[0] else b"")
        out += [inner[w] for w in words[1:]]
    return b"".join(out)


def _encoded(texts: pa.Array, definition: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each with the end id, and where each text's ids start (and the last end)."""
    inner, first = _loaded(definition)
    end = np.array([end_id], "<u4").tobytes()
    ids = [token_ids(t, inner, first) + end for t in texts.to_pylist()]
    return np.frombuffer(b"".join(ids), "<u4"), np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int64)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _tokenize(definition: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            symbols, starts = _encoded(batch.column(2), definition, end_id)
            ids = pa.array([symbols[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], ids], names=["doc_id", "id", "ids"])

    return run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in _slices(batches):
        found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"))
        size = max(len(found), len(total))
        total = np.pad(total, (0, size - len(total))) + np.pad(found, (0, size - len(found)))
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], names=["token", "n"])


def _code(lengths: np.ndarray, bounds: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = huffman.canonical_codes(lengths)
        for batch in _slices(batches):
            ids = batch.column(2).to_pylist()
            symbols = np.frombuffer(b"".join(ids), "<u4")
            starts = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int64)
            data, at, offset = huffman.encode(symbols, starts, lengths, codes)
            coded = [data[a:b] for a, b in zip(at[:-1], at[1:])]
            checks = [(offset[a : b : huffman.CHECKPOINT] - 8 * c).tolist() for a, b, c in zip(starts[:-1], starts[1:], at[:-1])]
            part = np.searchsorted(bounds, batch.column(1).to_numpy(), "left")
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), batch.column(1), batch.column(0), pa.array(np.diff(starts)),
                 pa.array(coded, pa.binary()), pa.array(checks, pa.list_(pa.int32()))], names=[x.split()[0] for x in _CODED.split(", ")])

    return run


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins coded documents to blocks; `start` counts the tokens of the same file before the block."""
    names = [x.split()[0] for x in _BLOCK.split(", ")]
    kinds = [pa.int32(), pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 5, pa.binary()]
    docs: list[tuple] = []
    block = start = held = 0

    def finished() -> pa.RecordBatch:
        part, ids, doc_ids, n, coded, checks = zip(*docs)
        sizes = list(map(len, coded))
        before = np.cumsum([0, *sizes])[:-1] * 8
        offsets = np.concatenate([np.asarray(c, np.int64) + b for c, b in zip(checks, before)])
        row = (part[0], block, start, ids, doc_ids, n, sizes, offsets, b"".join(coded))
        return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], names=names)

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if docs and (held >= BLOCK_TOKENS or row[0] != docs[0][0]):
                yield finished()
                start = start + held if row[0] == docs[0][0] else 0
                block, docs, held = block + 1, [], 0
            docs.append(row)
            held += row[3]
    if docs:
        yield finished()


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Writes the token ids of all rows of `docs` to the new folder `path`.

    `tokenizer` is the JSON definition of a byte-level tokenizer. Null texts count as empty and
    have the end id alone. Rows without an id come last. Rows that share an id follow each other.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), known_id(doc_id, text).alias("id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = written(rows.mapInArrow(_tokenize(tokenizer, end_id), "doc_id long, id long, ids binary"), "ids")
    counts = rows.select("ids").mapInArrow(_count, "token long, n long").groupBy("token").agg(
        F.sum("n").alias("n")).collect()  # a row for each id of the vocabulary at most
    total = np.zeros(max((r.token for r in counts), default=end_id) + 1, np.int64)
    for r in counts:
        total[r.token] = r.n
    lengths = huffman.code_lengths(total)
    files = max(1, round(total.sum() / FILE_TOKENS))
    shares = [i / files for i in range(1, files)]
    bounds = sorted(set(rows.agg(F.percentile_approx("id", shares, 100 * files)).first()[0] or [])) if shares else []
    spark = docs.sparkSession
    spark.createDataFrame(pa.table({"token": np.arange(len(lengths)), "bits": lengths.astype(np.int64)})).coalesce(1).write.parquet(f"{path}/code")
    coded = rows.mapInArrow(_code(lengths, bounds), _CODED)
    ordered = coded.repartitionById(len(bounds) + 1, F.col("part")).sortWithinPartitions("part", "id", "coded")
    ordered.mapInArrow(_assemble, _BLOCK).write.option("compression", "none").parquet(f"{path}/blocks")


def _decode(lengths: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = huffman.Decoder(lengths)
        for batch in batches:
            for start, ids, doc_ids, n, _, checks, coded in zip(*(c.to_pylist() for c in batch.columns)):
                n = np.array(n, np.int64)
                runs = -(-n // huffman.CHECKPOINT)
                counts = np.full(runs.sum(), huffman.CHECKPOINT)
                counts[np.cumsum(runs) - 1] = n - (runs - 1) * huffman.CHECKPOINT
                symbols = decoder.decode(coded, np.array(checks, np.int64), counts)
                ends = np.cumsum(n)
                texts = [symbols[a:b].astype("<u4").tobytes() for a, b in zip(ends - n, ends)]
                for at in range(0, len(ids), 256):
                    cut = slice(at, at + 256)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids[cut], pa.int64()), pa.array(ids[cut], pa.int64()), pa.array((start + ends - n)[cut]),
                         pa.array(texts[cut], pa.binary())], names=["doc_id", "id", "start", "ids"])

    return run


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document of a token file: doc_id, id, start and `ids`, little-endian 32-bit integers."""
    code = spark.read.parquet(f"{path}/code").orderBy("token").collect()  # the vocabulary
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.select("part", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).groupBy("part").agg(
        F.sum("n").alias("n"))  # a row for each file
    before = sizes.select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("before"))
    return blocks.join(F.broadcast(before), "part").select(
        (F.col("before") + F.col("start")).alias("start"), "ids", "doc_ids", "n_tokens", "sizes", "checkpoints", "coded").mapInArrow(
        _decode(np.array([r.bits for r in code], np.uint8)), _TOKENS)


def token_file_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the corpus as token ids, reads it back, and gives each document's place, length and checksum."""
    path = scratch_path(spark, "tokens")
    write_token_file(read_table(spark, tables_dir, "documents"), path, read_tokenizer(tokenizer_dir), end_id=2)
    return read_token_file(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
