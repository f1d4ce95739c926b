"""Near duplicates by SuperMinHash signatures, banding, exact verification and union-find.

A document is the set of its five-word shingles, and two documents are linked when the sets'
Jaccard similarity is 0.75 or more. In a SuperMinHash signature each element visits the
registers in the order of its own random permutation, and its value at the j-th one visited lies
between j and j + 1; once every register is below j, later visits can't change it and are left
out. Documents that agree in one of 32 bands of four registers are candidates: two with a
similarity of 0.75 miss each other in all bands with a probability of 5 in a million.

Candidates are compared in two rounds, so that a group of copies never costs all its pairs. First
every document of a band bucket meets the bucket's hub: the document that shares the most buckets,
which lies near the middle of its group. Then, where a bucket still holds several components, the
documents outside the largest one meet all others of the bucket. Registers estimate the similarity
first, full sets decide, and a document gets at most one link to each other component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glossa.llm.components import components
from glossa.llm.rows import known_id, one_row_each, written
from glossa.llm.shingles import mix, shingle_sets
from glossa.session import count_at_most, read_table

REGISTERS = 128
BAND_ROWS = 4
#: Pairs whose registers agree less often aren't verified: 4.5 standard deviations below 0.75.
LEAST_AGREEMENT = 0.75 - 4.5 * (0.75 * 0.25 / REGISTERS) ** 0.5
#: Documents of a bucket that are compared at once.
BLOCK = 1024
#: Elements whose permutations are held at once (one byte for each register).
_PERMUTED = 200_000

_SKETCH = "doc_id long, id long, n_shingles long, set_key binary, bands array<long>, registers binary"


def superminhash(elements: np.ndarray, owner: np.ndarray, n: int, registers: int = REGISTERS) -> np.ndarray:
    """Signatures of `n` sets; element i belongs to set `owner[i]`. Empty sets keep the largest value.

    A value has the number of the visit in its top byte and a random fraction below it.
    """
    values = np.full(n * registers, np.iinfo(np.uint32).max, np.uint32)
    order = None
    for visit in range(registers):
        if visit:
            unfinished = (values.reshape(n, registers) >> np.uint32(24)).max(1) >= visit
            live = unfinished[owner]
            if not live.any():
                break
            if not live.all():
                elements, owner = elements[live], owner[live]
                order = order[live] if order is not None and visit > 1 else order
        draw = mix(elements + np.uint64((visit + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        pick = visit + (draw >> np.uint64(32)) % np.uint64(registers - visit)
        pick = pick.astype(np.int64)
        rows = np.arange(len(elements))
        if visit == 0:
            slot, first_pick = pick, pick
        else:
            if visit == 1:
                first = first_pick[live]
                order = np.tile(np.arange(registers, dtype=np.uint8), (len(elements), 1))
                order[rows, first] = 0
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[rows, visit]
        value = np.uint32(visit << 24) | (draw & np.uint64(0xFFFFFF)).astype(np.uint32)
        np.minimum.at(values, owner * registers + slot, value)
    return values.reshape(n, registers)


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The signatures of many sets, a bounded number of elements at a time."""
    out, at = [], 0
    while at < len(sets):
        end, held = at + 1, len(sets[at])
        while end < len(sets) and held + len(sets[end]) <= _PERMUTED:
            held += len(sets[end])
            end += 1
        part = sets[at:end]
        out.append(superminhash(np.concatenate(part), np.repeat(np.arange(len(part)), [len(s) for s in part]), len(part)))
        at = end
    return np.concatenate(out) if out else np.zeros((0, REGISTERS), np.uint32)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 512):
            batch = whole.slice(at, 512)
            sets = shingle_sets(batch.column(2))
            values = _signatures(sets).astype(np.uint64)
            grouped = values.reshape(len(sets), -1, BAND_ROWS)
            bands = np.zeros(grouped.shape[:2], np.uint64)
            for k in range(BAND_ROWS):
                bands = mix(bands + grouped[:, :, k] + np.uint64(k + 1))
            bands = mix(bands + np.arange(bands.shape[1], dtype=np.uint64)).view(np.int64)
            short = (mix(values) & np.uint64(0xFFFF)).astype(np.uint16)
            keys = [np.array([s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s + np.uint64(7))), len(s)], np.uint64).tobytes()
                    if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(list(bands), pa.list_(pa.int64())), pa.array([r.tobytes() for r in short], pa.binary())],
                names=["doc_id", "id", "n_shingles", "set_key", "bands", "registers"])


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b, registers of a, registers of b) that agree often enough."""
    for batch in batches:
        one, two = (np.array([np.frombuffer(x, np.uint16) for x in batch.column(i).to_pylist()]) for i in (2, 3))
        if batch.num_rows:
            yield batch.select([0, 1]).filter(pa.array((one == two).mean(1) >= LEAST_AGREEMENT))


def _cells(handle, names: list[str]):
    """Applies `handle` to the rows of each cell (band, ask, part), which follow each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell: list[tuple] = []
        for batch in batches:
            for row in (r for at in range(0, batch.num_rows, 512) for r in zip(*(c.to_pylist() for c in batch.slice(at, 512).columns))):
                if cell and cell[0][:3] != row[:3]:
                    if found := handle([r for r in cell if r[3]], [r for r in cell if not r[3]]):
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=names)
                    cell = []
                cell.append(row)
        if cell and (found := handle([r for r in cell if r[3]], [r for r in cell if not r[3]])):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=names)

    return run


def _likely(asks: list[tuple], has: list[tuple]) -> list[tuple]:
    """The rows of a cell, without their registers, that agree often enough with a row of another component."""
    if not asks or not has:
        return []
    theirs, component = np.array([np.frombuffer(r[6], np.uint16) for r in has]), np.array([r[5] for r in has])
    out, wanted = [], np.zeros(len(has), bool)
    for row in asks:
        near = ((theirs == np.frombuffer(row[6], np.uint16)).mean(1) >= LEAST_AGREEMENT) & (component != row[5])
        if near.any():
            out.append(row[:6])
            wanted |= near
    return out + [has[i][:6] for i in np.flatnonzero(wanted)]


def _linked(asks: list[tuple], has: list[tuple]) -> list[tuple]:
    """For each asking row one link to each other component with a similar enough full set."""
    if not asks or not has:
        return []
    sizes = np.array([len(r[6]) // 8 for r in has])
    sets, starts = np.frombuffer(b"".join([r[6] for r in has]), np.int64), np.cumsum(sizes) - sizes
    out = []
    for row in asks:
        own = np.frombuffer(row[6], np.int64)
        at = np.minimum(np.searchsorted(own, sets), len(own) - 1)
        shared = np.add.reduceat((own[at] == sets).astype(np.int64), starts)
        partner = {has[i][5]: has[i][4] for i in np.flatnonzero(100 * shared >= 75 * (sizes + len(own) - shared))}
        out += [(min(row[4], other), max(row[4], other)) for component, other in partner.items() if component != row[5]]
    return out


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 512):
            batch = whole.slice(at, 512)
            sets = pa.array([np.sort(s.view(np.int64)).tobytes() for s in shingle_sets(batch.column(1))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], names=["id", "shingles"])


def _full_sets(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The shingles of the documents with the given distinct ids."""
    ids = written(ids, "candidates")
    if count_at_most(ids, 1_000_000) <= 1_000_000:
        ids = F.broadcast(ids)
    return written(texts.join(ids, "id", "left_semi").mapInArrow(_sets, "id long, shingles binary").dropDuplicates(["id"]), "shingles")


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b, set of a, set of b) whose sets are similar enough."""
    for batch in batches:
        near = []
        for one, two in zip(batch.column(2), batch.column(3)):
            one, two = np.frombuffer(one.as_buffer(), np.int64), np.frombuffer(two.as_buffer(), np.int64)
            shared = np.count_nonzero(one[np.minimum(np.searchsorted(one, two), len(one) - 1)] == two)
            near.append(100 * shared >= 75 * (len(one) + len(two) - shared))
        yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets have a Jaccard similarity of 0.75 or more."""
    sets = _full_sets(pairs.select("a").union(pairs.select("b")).distinct().toDF("id"), texts)
    both = pairs.join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "two"), "b").select("a", "b", "one", "two")
    return both.mapInArrow(_similar, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of `docs`: doc_id, n_shingles, component_id, kept, id.

    component_id is the smallest id that links reach. Documents without words have no shingles
    and no links. Null texts count as empty. A row without an id gets the stand-in `id` of
    `rows.known_id`; rows that share an id count as one document and share its component.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), known_id(doc_id, text).alias("id"),
                        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    sketches = written(texts.mapInArrow(_sketch, _SKETCH), "sketches")
    texts = texts.select("id", "text")
    with_words = sketches.where("n_shingles > 0")
    # Documents with equal sets are one node, named by the smallest id; only nodes are compared.
    nodes = written(with_words.groupBy("set_key").agg(
        F.min(F.struct("id", "bands", "registers")).alias("node")).select("node.*"), "nodes")
    spread = nodes.select("id", F.explode("bands").alias("band"))
    crowded = spread.groupBy("band").agg(F.count("id").alias("size")).where("size > 1")
    shared = written(spread.join(crowded, "band"), "buckets")
    weight = shared.groupBy("id").agg(F.sum("size").alias("weight"))
    hubs = shared.join(weight, "id").groupBy("band").agg(
        F.max(F.struct("weight", (-F.col("id")).alias("id"))).alias("hub")).select("band", (-F.col("hub.id")).alias("hub"))
    registers = nodes.select("id", "registers")
    spokes = shared.join(hubs, "band").where("id != hub").select(
        F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
    spokes = spokes.join(registers.toDF("a", "one"), "a").join(registers.toDF("b", "two"), "b").select("a", "b", "one", "two")
    links = written(_verified(written(spokes.mapInArrow(_agreement, "a long, b long"), "pairs"), texts), "links")
    # A document's rows may hold several texts; their nodes belong together.
    member = with_words.groupBy("set_key").agg(F.min("id").alias("node"))
    same = with_words.join(member, "set_key").where("id != node").select(F.col("id").alias("a"), F.col("node").alias("b"))
    found = components(links)
    placed = shared.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("component"))
    largest = placed.groupBy("band", "component").count().groupBy("band").agg(
        F.max(F.struct("count", "component")).alias("main"), F.sum("count").alias("size"))
    open_ = largest.where("main.count < size").select(
        "band", F.col("main.component").alias("main"),
        F.ceil((F.col("size") - F.col("main.count")) / BLOCK).cast("int").alias("asks"),
        F.ceil(F.col("size") / BLOCK).cast("int").alias("parts"))
    rows = placed.join(open_, "band").join(registers, "id")
    cell = ["band", "ask", "part"]
    outside = rows.where("component != main").select(
        "band", F.pmod(F.hash("id"), "asks").alias("ask"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.lit(True).alias("asking"), "id", "component", "registers")
    inside = rows.select(
        "band", F.explode(F.sequence(F.lit(0), F.col("asks") - 1)).alias("ask"), F.pmod(F.hash("id"), "parts").alias("part"),
        F.lit(False).alias("asking"), "id", "component", "registers")
    cells = outside.unionByName(inside).repartition(*cell).sortWithinPartitions(*cell)
    names = [*cell, "asking", "id", "component"]
    likely = written(cells.mapInArrow(_cells(_likely, names), "band long, ask long, part long, asking boolean, id long, component long"), "likely")
    sets = _full_sets(likely.select("id").distinct(), texts)
    cells = likely.join(sets, "id").select(*names, "shingles").repartition(*cell).sortWithinPartitions(*cell)
    links = links.unionByName(cells.mapInArrow(_cells(_linked, ["a", "b"]), "a long, b long"))
    found = components(links.unionByName(same))
    return sketches.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"), "id")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def _told_apart(docs: DataFrame) -> DataFrame:
    """(row, doc_id, text) for each row; the id is left out where rows with different texts share it."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    key = F.xxhash64("text")
    shared = written(rows.where("doc_id is not null").groupBy("doc_id").agg(F.min(key).alias("low"), F.max(key).alias("high")).where(
        "low < high").select("doc_id", F.lit(True).alias("shared")), "shared-ids")
    if shared.isEmpty():
        return rows
    return rows.join(shared, "doc_id", "left").select("row", F.when(F.col("shared").isNull(), F.col("doc_id")).alias("doc_id"), "text")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one row of each group of near duplicates, the one with the smallest id.

    Rows that share an id but not their text are documents of their own.
    """
    rows = _told_apart(docs)
    found = written(near_duplicates(rows), "groups")
    return one_row_each(rows, [known_id()], found.where("not kept").select("id").distinct(),
                        found.where("kept").select("id")).select("row.*")
