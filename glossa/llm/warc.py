"""Web pages in WARC archives: written in segments, read back and put together again.

A long record is stored in segments, which may lie in different files. Continuation records are
grouped by the record that they continue, put in order of their segment number and joined if
their length is the total that the last one states. The HTTP response inside has its body in
chunked transfer framing. Pages that repeat a long payload are stored as revisits without it, which
name the record that has it. Every record is a gzip member of its own, so that readers can start at any record.
"""

from __future__ import annotations

import zlib
from base64 import b16encode, b32decode, b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glossa.llm.rows import written
from glossa.session import count_at_most, read_table, scratch_path

#: Shorter payloads are stored each time.
LEAST_REVISIT = 1000
#: Bytes of content in one record, and in one chunk of a body.
SEGMENT_BYTES = 65_536
CHUNK_BYTES = 8192
#: A gzip member of fewer than 16 MB ends with a zero byte, the highest of its length. The writer puts that byte after each row.
MEMBER_BYTES = 8 << 20
MEMBER_END = b"\0"
#: Up to so many revisits are sent to every executor.
BROADCAST_ROWS = 1_000_000

END = "\r\n\r\n"
_RECORD = "kind string, origin string, number int, total long, block binary, page_id long, refers_to long, digest string, whole boolean"
_PAGE = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, complete boolean, payload binary"


def _cut(data: bytes, size: int) -> Iterator[bytes]:
    """Pieces of about `size` bytes, none of which ends inside a UTF-8 character."""
    at = 0
    while at < len(data):
        end = at + size
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        yield data[at:end]
        at = end


def chunked(body: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The body in chunked transfer framing."""
    return b"".join(b"%x\r\n%s\r\n" % (len(piece), piece) for piece in _cut(body, size)) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes | None:
    """The body of a chunked message, trailers left out; None if the framing is broken or cut short."""
    out, at = [], 0
    while True:
        line = framed.find(b"\r\n", at)
        try:
            size = int(framed[at:line].split(b";")[0], 16) if line >= 0 else -1
        except ValueError:
            return None
        if size < 0 or line + 2 + size + 2 > len(framed):
            return None
        if size == 0:
            return b"".join(out)
        out.append(framed[line + 2 : line + 2 + size])
        at = line + 2 + size
        if framed[at : at + 2] != b"\r\n":
            return None
        at += 2


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """The record as a gzip member (very long ones as several), without the last byte."""
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in {**fields, "Content-Length": len(block)}.items())
    data = b"%s\r\n%s\r\n\r\n" % (head.encode(), block)
    members = b"".join(zlib.compress(data[at : at + MEMBER_BYTES], wbits=31) for at in range(0, len(data), MEMBER_BYTES))
    return members.removesuffix(MEMBER_END)


def _name(page: int | None, tag: int, copy: int = 1) -> str:
    return f"<urn:page:{'' if page is None else page}:{tag & (1 << 64) - 1:016x}{f':{copy}' if copy > 1 else ''}>"


def _records(segment_bytes: int):
    """The records of each page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 128):
                out = []
                for page, url, body, tag, copy, refers, refers_tag in zip(*(c.to_pylist() for c in whole.slice(at, 128).columns)):
                    url = "".join((url or "about:blank").split())
                    name = _name(page, tag, copy)
                    digest = "sha1:" + b32encode(sha1(body).digest()).decode()
                    common = {"WARC-Record-ID": name, "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": url,
                              "Content-Type": "application/http;msgtype=response"}
                    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                    if refers is not None:
                        out.append(_record({"WARC-Type": "revisit", **common, "WARC-Payload-Digest": digest,
                                            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                                            "WARC-Refers-To": _name(refers, refers_tag)},
                                           head + b"Content-Length: %d\r\n\r\n" % len(body)))
                        continue
                    parts = list(_cut(head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(body), segment_bytes))
                    for i, part in enumerate(parts):
                        if i == 0:
                            fields = {"WARC-Type": "response", **common, "WARC-Payload-Digest": digest}
                        else:
                            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"{name[:-1]}:segment-{i + 1}>", "WARC-Date": common["WARC-Date"],
                                      "WARC-Segment-Origin-ID": name}
                        if len(parts) > 1:
                            fields["WARC-Segment-Number"] = i + 1
                        if i and i == len(parts) - 1:
                            fields["WARC-Segment-Total-Length"] = sum(map(len, parts))
                        out.append(_record(fields, part))
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])

    return run


def _numbered(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows with a column `copy`: 1, and on to the number of copies for rows that repeat in full.

    Only such rows are shuffled: one of each is kept, multiplied again and dealt out by its number.
    """
    repeated = written(keys.groupBy("tag").count().where("count > 1"), "repeated")
    if repeated.isEmpty():
        return rows.withColumn("copy", F.lit(1).cast("long"))
    few = F.broadcast(repeated) if count_at_most(repeated, BROADCAST_ROWS) <= BROADCAST_ROWS else repeated
    single = rows.join(few, "tag", "left_anti").withColumn("copy", F.lit(1).cast("long"))
    one = rows.join(few, "tag").groupBy("tag").agg(F.first(F.struct(*rows.columns)).alias("row"), F.first("count").alias("n"))
    starts = one.withColumn("start", F.explode(F.sequence(F.lit(1).cast("long"), "n", F.lit(1000).cast("long"))))
    copies = starts.withColumn("copy", F.explode(F.sequence("start", F.least("n", F.col("start") + 999))))
    return single.unionByName(copies.repartition("tag", "copy").select("row.*", "copy"))


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   segment_bytes: int = SEGMENT_BYTES) -> None:
    """Writes one record for each page to archives (`.warc.gz`) in the new folder `path`.

    Of equal payloads of at least 1000 bytes the one with the largest page id is stored, the others
    refer to it. A null html is an empty payload. Pages without an id are always stored, and so are repeated
    rows of the page that others refer to.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("body"))
    rows = rows.withColumn("digest", F.sha1("body")).withColumn("tag", F.xxhash64(F.coalesce("page_id", F.lit(-1)), F.coalesce("url", F.lit("")), "digest"))
    keys = written(rows.select("page_id", "digest", "tag", (F.length("body") >= LEAST_REVISIT).alias("long")), "pages")
    long_ = keys.where("long and page_id is not null").select("page_id", "digest", "tag")
    stored = long_.groupBy("digest").agg(F.max(F.struct("page_id", "tag")).alias("last"), F.min("page_id").alias("least")).where("least < last.page_id")
    stored = stored.select("digest", F.col("last.page_id").alias("refers_to"), F.col("last.tag").alias("refers_tag"))
    again = written(long_.join(stored, "digest").where("page_id != refers_to").select("tag", "refers_to", "refers_tag").distinct(), "revisits")
    few = count_at_most(again, BROADCAST_ROWS) <= BROADCAST_ROWS
    rows = _numbered(rows.drop("digest"), keys).join(F.broadcast(again) if few else again, "tag", "left")
    records = rows.select("page_id", "url", "body", "tag", "copy", "refers_to", "refers_tag").mapInArrow(_records(segment_bytes), "value binary")
    # A cast to string keeps the bytes as they are, and the text writer adds nothing but the separator.
    records.select(F.col("value").cast("string")).write.option("lineSep", MEMBER_END.decode()).text(path)
    file_path = spark._jvm.org.apache.hadoop.fs.Path
    folder = file_path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    for found in [x.getPath() for x in files.listStatus(folder) if x.getPath().getName().startswith("part-")]:
        if not files.rename(found, file_path(folder, found.getName().removesuffix(".txt") + ".warc.gz")):
            raise OSError(f"could not name the archive {found.toString()}")


def _parsed(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and content of each record of a gzipped archive, unpacked as they are read."""
    unzip, at, buffer = zlib.decompressobj(31), 0, bytearray()

    def fill(size: int) -> bool:
        nonlocal unzip, at
        while len(buffer) < size:
            data = unzip.unconsumed_tail or content[at : at + 65_536]
            if not unzip.unconsumed_tail:
                at += len(data)
            if not data:
                return False
            buffer.extend(unzip.decompress(data, 1 << 20))
            if unzip.eof:
                at -= len(unzip.unused_data)
                unzip = zlib.decompressobj(31)
        return True

    while True:
        end, want = -1, 1024
        while end < 0:
            more = fill(want)
            end, want = buffer.find(END.encode()), want * 2
            if end < 0 and not more:
                return
        lines = bytes(buffer[:end]).decode().split("\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        size = int(fields["content-length"])
        fill(end + 4 + size + 4)
        yield fields, bytes(buffer[end + 4 : end + 4 + size])
        del buffer[: end + 4 + size + 4]


def _page_of(name: str) -> int | None:
    number = name.strip("<>").split(":")[2]
    return int(number) if number else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.string(), pa.bool_()]
    names = [x.split()[0] for x in _RECORD.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    rows, held = [], 0
    for archives in batches:
        for content in archives.column(0).to_pylist():
            for fields, block in _parsed(content):
                origin = fields.get("warc-segment-origin-id", fields["warc-record-id"])
                total, refers = fields.get("warc-segment-total-length"), fields.get("warc-refers-to")
                digest = fields.get("warc-payload-digest", "").partition(":")[2]
                rows.append((
                    fields["warc-type"], origin, int(fields.get("warc-segment-number", 1)), int(total) if total else None, block,
                    _page_of(origin), _page_of(refers) if refers else None,
                    b16encode(b32decode(digest)).decode().lower() if digest else None, "warc-segment-number" not in fields))
                held += len(block)
                if held > 8 << 20 or len(rows) >= 1000:
                    yield batch(rows)
                    rows, held = [], 0
    if rows:
        yield batch(rows)


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The page of each complete message."""
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.bool_(), pa.binary()]
    for whole in batches:
        for at in range(0, whole.num_rows, 128):
            out = []
            for kind, block, page, refers, digest, complete in zip(*(c.to_pylist() for c in whole.slice(at, 128).columns)):
                head, _, body = block.partition(END.encode())
                fields = {k.lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
                if kind == "revisit":
                    out.append((page, int(fields[b"content-length"]), digest, kind, refers, complete, None))
                    continue
                if fields.get(b"transfer-encoding") == b"chunked":
                    body = unchunked(body) if complete else None
                own = sha1(body).hexdigest() if body is not None else None
                complete = complete and own == digest
                out.append((page, len(body) if complete else None, digest, kind, None, complete, body if complete else None))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=[x.split()[0] for x in _PAGE.split(", ")])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each response or revisit in the archives of a folder.

    Columns: page_id, payload_bytes, payload_digest (SHA-1 in hex), record_type, refers_to, complete
    and payload. A response is complete if all its segments are there, their length is the stated
    total, and the decoded body has the stated digest; else payload and payload_bytes are null.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    records = written(files.mapInArrow(_read, _RECORD), "segments")
    columns = ["kind", "block", "page_id", "refers_to", "digest", "complete"]
    single = records.where("whole").withColumn("complete", F.lit(True)).select(columns)
    segments = F.array_sort(F.collect_list(F.struct("number", "block")))
    joined = records.where("not whole").groupBy("origin").agg(
        segments.alias("segments"), F.max("total").alias("total"), F.max("page_id").alias("page_id"), F.max("digest").alias("digest"))
    numbers = F.transform("segments", lambda s: s["number"])
    length = F.aggregate("segments", F.lit(0).cast("long"), lambda n, s: n + F.length(s["block"]))
    joined = joined.select(
        F.lit("response").alias("kind"), F.array_join(F.transform("segments", lambda s: s["block"].cast("string")), "").cast("binary").alias("block"),
        "page_id", F.lit(None).cast("long").alias("refers_to"), "digest",
        F.coalesce((length == F.col("total")) & (numbers == F.sequence(F.lit(1), F.size("segments"))), F.lit(False)).alias("complete"))
    return single.unionByName(joined).mapInArrow(_payloads, _PAGE)


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages, reads the archives back, and describes the record of each page."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).drop("payload")
