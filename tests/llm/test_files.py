"""Token files, archives and packing: exact round trips and brute-force optima."""

import glob
import os
import zlib
from collections import Counter
from hashlib import sha1
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from glossa.llm import huffman, packing, token_file, warc
from glossa.session import read_table

ODD = ["", None, " ", "  a", "a  b ", "\n\na b\t c", "a \n b", "é　x y", "a\n", "it's a\r\nb", "\U0001f600 \U0001f600\n", "\x1c x \x85y",
       "one<|endoftext|>two <|endoftext|>\n<|endoftext|>", "<|endoftext|"]


def test_codes_are_short_and_decodable():
    rng = np.random.default_rng(0)
    for n in (2, 3, 50, 3000):
        counts = rng.integers(1, 10_000, n) ** 2
        lengths = huffman.code_lengths(counts, 12)
        assert lengths.max() <= 12 and sum(2.0 ** -int(x) for x in lengths) == 1
        symbols, starts = rng.choice(n, 5000), np.array([0, 0, 10, 700, 5000])
        data, _, offset = huffman.encode(symbols, starts, lengths, huffman.canonical_codes(lengths))
        runs = np.array([0, 10, 700, 2000])
        assert (huffman.Decoder(lengths).decode(data, offset[runs], np.diff([*runs, 5000])) == symbols).all()


def test_token_file_round_trip(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(token_file, "FILE_TOKENS", 50_000)
    docs = read_table(spark, sf0001, "documents").select("doc_id", "text").unionByName(
        spark.createDataFrame([(10**9 + i, t) for i, t in enumerate(ODD)], "doc_id long, text string"))
    docs.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    tokenizer, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), 0
    got = {r.doc_id: tuple(r)[1:] for r in token_file.token_file_report(spark, scratch).collect()}
    for doc_id, text in sorted(docs.collect()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_archives_round_trip(spark, scratch):
    pages = [(1, "u", "é" * 900), (2, "u x", "é" * 900), (3, None, "é" * 200_000), (4, "", None), (5, "v", "x" * 999), (6, "v", "x" * 999),
             (7, "w", "\r\n\r\nWARC/1.1\r\n\r\n" * 99), (None, "n", "no id"), (8, "r", "same" * 400), (8, "r", "same" * 400)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(table, f"{scratch}/a", segment_bytes=5000)
    got = warc.read_archives(spark, f"{scratch}/a").collect()
    assert len(got) == len(pages) and all(r.complete for r in got)
    assert {(r.page_id, r.record_type, r.refers_to) for r in got if r.record_type == "revisit"} == {(1, "revisit", 2)}
    texts = {i: (t or "").encode() for i, _, t in pages}
    assert all(r.payload == texts[r.page_id] for r in got if r.record_type == "response")
    assert {r.page_id: r.payload_bytes for r in got} == {i: len(t) for i, t in texts.items()}


def _members(path):
    """The records of an archive as another reader finds them: each gzip member is one record."""
    data = open(path, "rb").read()
    while data:
        unzip = zlib.decompressobj(31)
        record = unzip.decompress(data)
        assert unzip.eof and record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        head, _, block = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert len(block) == int(fields["Content-Length"]) + 4
        yield fields
        data = unzip.unused_data


def test_revisits_name_the_record_that_has_the_payload(spark, scratch):
    pages = [(i, f"u{i % 3}", "long" * 300 + str(i % 4)) for i in range(40)] + [(39, "u0", "long" * 300 + "3")] * 1500 + [(39, "other", "long" * 300 + "3")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/a")
    records = [r for path in glob.glob(f"{scratch}/a/*.warc.gz") for r in _members(path)]
    by_id = {r["WARC-Record-ID"]: r for r in records}
    assert len(by_id) == len(records) == len(pages)
    revisits = [r for r in records if r["WARC-Type"] == "revisit"]
    assert len(revisits) == 36
    for r in revisits:
        target = by_id[r["WARC-Refers-To"]]
        assert target["WARC-Type"] == "response" and target["WARC-Payload-Digest"] == r["WARC-Payload-Digest"]


def test_archive_report_describes_every_page(spark, sf0001, scratch):
    pages = read_table(spark, sf0001, "pages").select("page_id", "url", "html")
    n = pages.count()
    again = pages.where("page_id % 3 = 0").selectExpr("page_id + 1000000000 as page_id", "url", "html")
    pages.unionByName(again).write.parquet(f"{scratch}/pages.parquet")
    rows = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{scratch}/pages.parquet").collect()}
    last = {}
    for i, body in rows.items():
        last[body] = max(i, last.get(body, i))
    got = warc.archive_report(spark, scratch).collect()
    assert len(got) == len(rows) > n
    for r in got:
        body = rows[r.page_id]
        refers = last[body] if len(body) >= 1000 and last[body] != r.page_id else None
        assert (r.payload_bytes, r.payload_digest) == (len(body), sha1(body).hexdigest())
        assert (r.record_type, r.refers_to) == ("response" if refers is None else "revisit", refers)


def test_no_pages_make_no_records(spark, scratch):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert warc.archive_report(spark, scratch).count() == 0


def test_broken_framing_is_noticed():
    framed = warc.chunked(b"abc" * 9000)
    assert warc.unchunked(framed) == b"abc" * 9000
    assert warc.unchunked(framed[:-10]) is None and warc.unchunked(b"zz\r\nabc") is None


def test_boundaries_have_the_least_padding():
    rng = np.random.default_rng(3)
    for _ in range(20):
        lengths = np.sort(rng.choice(np.arange(1, 60), 9, replace=False))
        counts = rng.integers(1, 30, 9)

        def padding(ends):
            return sum(int(c) * (min(e for e in ends if e >= n) - int(n)) for n, c in zip(lengths, counts))

        best = min(padding([*ends, lengths[-1]]) for ends in combinations(lengths[:-1], 3))
        assert padding(packing.best_boundaries(lengths, counts, 4)) == best


def test_batches_hold_every_token_once(spark, sf0001, odd_docs, no_docs):
    docs = read_table(spark, sf0001, "documents")
    rows = packing.packed(docs, max_length=300, buckets=4, batch_tokens=2000).collect()
    assert sum(r.n_tokens for r in rows) == sum(len((r.text or "").split()) + 1 for r in docs.collect())
    assert len({(r.bucket, r.batch, r.slot) for r in rows}) == len(rows)
    for bucket in {r.bucket for r in rows}:
        own = [r for r in rows if r.bucket == bucket]
        full = 2000 // own[0].padded_length
        assert {r.batch for r in own} == set(range(-(-len(own) // full))) and all(r.n_tokens <= r.padded_length for r in own)
    assert packing.packed(odd_docs).select("doc_id").distinct().count() == odd_docs.select("doc_id").distinct().count()
    assert packing.packed(no_docs).count() == 0


def test_batches_are_measured_in_tokens(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {r.doc_id: len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect()}
    for rows in (packing.packing_report(spark, sf0001).collect(), corpus_pipeline.batches(spark, docs, sf0001).collect()):
        got = Counter()
        for r in rows:
            got[r.doc_id] += r.n_tokens
        assert got == want and max(r.n_tokens for r in rows) <= packing.MAX_LENGTH
