import gzip
import json
import os

import pytest
from glossa.sources import feed

# Made-up landed lines for the test: good records, string labels, broken and odd lines.
LINES = [
    ('{"label": 3, "title": "t", "description": "d"}', "ok", 3, "d", False),
    ('{"label": "2", "text": "x"}', "ok", 2, "x", True),
    ('{"label": 1, "description": null, "text": "x"}', "ok", 1, None, False),
    ('{"title": "t", "description": "d"}', "no_label", None, "d", False),
    ('{"label": null, "text": "x"}', "no_label", None, "x", True),
    ('{"label": 7, "text": "x"}', "bad_label", None, "x", True),
    ('{"label": "four", "text": "x"}', "bad_label", None, "x", True),
    ('[{"label": 1}]', "not_object", None, None, False),
    ('{"label": 1, "text": "cut', "unparsable", None, None, False),
    ('{"label": 1} junk', "unparsable", None, None, False),
    ('{"label": 1}{"label": 2}', "unparsable", None, None, False),
    ('{"label": 1}, {"label": 2}', "unparsable", None, None, False),
    ('{"label": 1}]', "unparsable", None, None, False),
    ('{"label": 1}}', "unparsable", None, None, False),
    ('{"label": 1}], [2', "unparsable", None, None, False),
    ('{"label": " 3 ", "text": "x"}', "bad_label", None, "x", True),
    ('{"label": "+3", "text": "x"}', "bad_label", None, "x", True),
    ('{"label": "03", "text": "x"}', "bad_label", None, "x", True),
    ('', "blank", None, None, False),
    ('  \t', "blank", None, None, False),
    ('{"text": "caf\\u00e9", "label": 4, "extra": [1, 2]}', "ok", 4, "café", True),
]


def test_reasons_and_fields(spark):
    rows = [("landing/train/a.jsonl", i + 1, p) for i, (p, *_) in enumerate(LINES)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, payload string")
    got = {r.line_no: r for r in feed.parse_lines(df).collect()}
    for i, (_, reason, label, text, had_text) in enumerate(LINES):
        r = got[i + 1]
        assert r.reason == reason, LINES[i]
        assert r.split == "train"
        if reason == "ok":
            assert r.label == label and r.y == label - 1
        if reason not in ("blank", "unparsable", "not_object"):
            assert r.description == text
            assert r.had_text_key == had_text


def test_read_landed_lines_plain_and_gzip(spark, scratch):
    os.makedirs(os.path.join(scratch, "landing", "test"))
    payloads = [json.dumps({"label": 1 + i % 4, "text": f"row {i}"}) for i in range(2500)]
    plain = os.path.join(scratch, "landing", "test", "p1.jsonl")
    with open(plain, "w") as fh:
        fh.write("\n".join(payloads) + "\n")
    gz = os.path.join(scratch, "landing", "test", "p2.jsonl.gz")
    with gzip.open(gz, "wt") as fh:
        fh.write("\n".join(payloads[:100]) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = feed.read_landed_lines(spark, [plain, gz]).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in lines:
        by_file.setdefault(os.path.basename(r.file_name), {})[r.line_no] = r.payload
    assert by_file["p1.jsonl"] == {i + 1: p for i, p in enumerate(payloads)}
    assert by_file["p2.jsonl.gz"] == {i + 1: p for i, p in enumerate(payloads[:100])}
