"""The tree of shared conversation beginnings, with totals for every subtree.

Conversations that begin with the same turns share nodes, so a cache or a trainer can read each
shared beginning once. A node's totals come from below: nodes are sorted by descending depth, and each
sends its totals to its parent through a priority queue that is ordered like the nodes, so that a parent
finds all its messages when its turn comes (time-forward processing).

The tree is cut into shards for that. A node with very many conversations is not part of any shard; the
subtrees below such nodes are. The shards' roots pass their totals on, summed by Spark, to the few nodes
above them, which then form one last shard.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from hashlib import blake2b, sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glossa.llm.rows import written

#: Fewer nodes than this stand above the shards: each has more than this part of all turns below it.
TOP_NODES = 50_000
#: A subtree with so few conversations is never split.
LEAST_SPLIT = 1_000
#: Messages that a queue holds before it packs them away.
QUEUE = 100_000

_ROOT = bytes(16)
_CHAIN = "conv_id long, chain binary, sizes array<long>, node binary, ids string"
_STEP = "node binary, parent binary, depth long, bytes long, shard binary, conv_id long"
_TOTALS = "node binary, shard binary, parent binary, n_children long, n_leaves long, saved long"


class SpillingQueue:
    """A priority queue that packs its messages into compressed sorted runs when there are many."""

    def __init__(self, limit: int = QUEUE):
        self.limit, self.heap, self.heads, self.spilled = limit, [], [], 0

    def __bool__(self) -> bool:
        return bool(self.heap or self.heads)

    def push(self, message: tuple) -> None:
        heappush(self.heap, message)
        if len(self.heap) > self.limit:
            held = sorted(self.heap)
            run = iter([zlib.compress(pickle.dumps(held[i : i + 1000]), 1) for i in range(0, len(held), 1000)])
            self.heap, self.spilled = [], self.spilled + 1
            self._next(self.spilled, (m for block in run for m in pickle.loads(zlib.decompress(block))))

    def _next(self, number: int, run: Iterator[tuple]) -> None:
        if (first := next(run, None)) is not None:
            heappush(self.heads, (first, number, run))

    def first(self) -> tuple:
        return min(self.heap[0] if self.heap else self.heads[0][0], self.heads[0][0] if self.heads else self.heap[0])

    def pop(self) -> tuple:
        if not self.heads or self.heap and self.heap[0] <= self.heads[0][0]:
            return heappop(self.heap)
        first, number, run = heappop(self.heads)
        self._next(number, run)
        return first


def _rows(rows: Iterator[tuple], ddl: str, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in ddl.split(", "))])
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 1024).columns))


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that each conversation passes, and for each node the ids of those that end there, in pieces."""

    def rows() -> Iterator[tuple]:
        ends: dict[bytes, list[str]] = {}
        first: dict[bytes, int] = {}
        held, conv, chain, sizes = 0, None, [_ROOT], [0]

        def finished() -> tuple:
            first.setdefault(chain[-1], conv)
            ends.setdefault(chain[-1], []).append(str(conv))
            return conv, b"".join(chain), sizes, None, None

        for conv_id, position, role, text in _values(batches):
            if conv_id != conv:
                if conv is not None:
                    yield finished()
                    held += 1
                    if held == QUEUE:
                        yield from ((first[n], None, None, n, ",".join(x)) for n, x in ends.items())
                        ends, first, held = {}, {}, 0
                conv, chain, sizes = conv_id, [_ROOT], [0]
            if position is not None:
                role, text = role.encode(), text.encode()
                chain.append(blake2b(b"%b%d:%b%b" % (chain[-1], len(role), role, text), digest_size=16).digest())
                sizes.append(len(text))
        if conv is not None:
            yield finished()
        yield from ((first[n], None, None, n, ",".join(x)) for n, x in ends.items())

    return _rows(rows(), _CHAIN)


def _steps(top: set[bytes]):
    """A row for each node that a conversation passes, with the root of the node's shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv, chain, sizes in _values(batches):
                parent = shard = None
                for depth, size in enumerate(sizes):
                    node = chain[16 * depth : 16 * depth + 16]
                    if shard is None and node not in top:
                        shard = node
                    yield node, parent, depth, size, shard, conv
                    parent = node

        return _rows(rows(), _STEP)

    return run


def _forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of all nodes of the shards, which come one after the other, each by descending depth."""

    def rows() -> Iterator[tuple]:
        queue = SpillingQueue()
        for shard, up, node, parent, saved, children, leaves in _values(batches):
            while queue and queue.first()[:3] == (shard, up, node):
                *_, more, more_saved = queue.pop()
                children, leaves, saved = children + 1, leaves + more, saved + more_saved
            leaves = leaves if children else 1
            if node != shard and parent is not None:
                queue.push((shard, up + 1, parent, leaves, saved))
            yield node, shard, parent, children, leaves, saved

    return _rows(rows(), _TOTALS)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        node = digest = None
        for at, ids in _values(batches):
            if at != node:
                if node is not None:
                    yield node, digest.hexdigest()
                node, digest = at, sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        if node is not None:
            yield node, digest.hexdigest()

    return _rows(rows(), "node binary, ends_sha256 string")


def prefix_tree(turns: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations in `turns` (conv_id, position, role, text).

    Columns: conv_id (smallest member), depth (turns), parent_conv_id, n_convs (members), n_children,
    n_leaves, saved_tokens (bytes of text that members needn't repeat, over the subtree) and
    ends_sha256 (of the ids, ascending and comma-joined, of the conversations that end there). The
    root has depth 0 and no parent.

    Null roles and texts count as empty. A row with a null position adds no turn; it makes sure
    that a conversation without turns is counted. Turns that share a position are ordered by role and text.
    Rows without a conversation id belong to no conversation and are left out. An empty table has no nodes.
    """
    order = ["conv_id", "position", "role", "text"]
    known = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "position", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    sorted_turns = known.where("conv_id is not null").repartitionByRange("conv_id").sortWithinPartitions(*order)
    chains = written(sorted_turns.mapInArrow(_chains, _CHAIN), "chains")
    passed = chains.where("chain is not null").select("conv_id", "chain", "sizes")
    steps = passed.agg(F.sum(F.size("sizes"))).first()[0] or 0
    limit = max(LEAST_SPLIT, steps // TOP_NODES)
    crowded = passed.mapInArrow(_steps(set()), _STEP).groupBy("node").count().where(F.col("count") > limit)
    top = {bytes(r.node) for r in crowded.select("node").collect()}  # fewer than TOP_NODES
    nodes = written(passed.mapInArrow(_steps(top), _STEP).groupBy("node", "parent", "depth", "bytes", "shard").agg(
        F.count("conv_id").alias("n_convs"), F.min("conv_id").alias("conv_id")), "nodes")
    own = (F.col("n_convs") - 1) * F.col("bytes")
    inner = nodes.where("shard is not null").select(
        "shard", (-F.col("depth")).alias("up"), "node", "parent", own.alias("saved"), F.lit(0).alias("children"), F.lit(0).alias("leaves"))
    below = written(inner.repartition("shard").sortWithinPartitions("shard", "up", "node").mapInArrow(_forward, _TOTALS), "shards")
    passed_on = below.where("node = shard").groupBy("parent").agg(
        F.count("node").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved").alias("more")).withColumnRenamed("parent", "node")
    upper = nodes.where("shard is null").join(passed_on, "node", "left").select(
        F.lit(b"").alias("shard"), (-F.col("depth")).alias("up"), "node", "parent", (own + F.coalesce("more", F.lit(0))).alias("saved"),
        F.coalesce("children", F.lit(0)).alias("children"), F.coalesce("leaves", F.lit(0)).alias("leaves"))
    above = upper.coalesce(1).sortWithinPartitions("up", "node").mapInArrow(_forward, _TOTALS)
    pieces = chains.where("node is not null").select("node", "conv_id", "ids").repartition("node").sortWithinPartitions("node", "conv_id")
    ends = pieces.select("node", "ids").mapInArrow(_joined_ids, "node binary, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    totals = below.unionByName(above).select("node", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"))
    return nodes.join(totals, "node").join(ends, "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"))
