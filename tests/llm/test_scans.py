"""Personal data, secrets, benchmark passages and quality. All personal data and credentials here are made up for the tests."""

import json
import random
import re
from base64 import b64encode, urlsafe_b64encode
from collections import defaultdict
from hashlib import sha256

import pytest

from glossa.llm import decontamination, personal_data, quality, secrets, token_file
from glossa.session import read_table
from tests.llm.conftest import words

TEXTS = [
    "a@b.com_foo@x.org é 1.2.3.4.5.6.7.8 x", "+1 2", "+12345678901 4111 1111 1111 1111", "1.2.3.999 01.002.3.4", "x@y a@b.c.d- @",
    'PassWord = "abcdef" TOKEN:abc tokſen=aaaaaaa', "AKIA" + "A" * 15 + " AKIA" + "B" * 16, "a" * 30 + " " + "g" * 30, "", None,
    "\U0001f600 a@b.co 10.0.0.1", "4111-1111-1111-1111-1", "9" * 5000 + ".1.1.1", "a." * 4000 + "@x.y", "x@" + "a." * 20000 + "b", "1 " * 30000,
]


def _luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def _n_digits(text):
    return len(re.sub("[^0-9]", "", text))


PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in m[0].split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= _n_digits(m[0]) <= 19 and _luhn(re.sub("[^0-9]", "", m[0]))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= _n_digits(m[0]) <= 15),
]
SECRET = [
    ("assign", r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
    ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24),
]


def _digest(text, kinds):
    found = [(m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, p, ok) in enumerate(kinds) for m in re.finditer(p, text or "") if ok(m)]
    return sha256(",".join(x[2] for x in sorted(found)).encode()).hexdigest()


def _same_spans(spark, sf, tmp_path, report, kinds):
    docs = read_table(spark, sf, "documents").select("doc_id", "text").unionByName(
        spark.createDataFrame([(10**9 + i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in report(spark, str(tmp_path)).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {i: r.base_sha256 for i, r in got.items()} == {i: _digest(t, kinds) for i, t in texts.items()}
    for i, r in got.items():
        base = [f"{name}:{m.start()}:{m.end()}" for name, p, ok in kinds for m in re.finditer(p, texts[i] or "") if ok(m)]
        assert [r[f"n_{name}"] for name, _, _ in kinds] == [sum(x.startswith(f"{name}:") for x in base) for name, _, _ in kinds]
        assert set(base) <= set(r.spans.split(","))


@pytest.mark.parametrize("report", [personal_data.personal_data_report, secrets.secret_report, token_file.token_file_report])
def test_reports_of_no_rows_and_of_repeated_ones(spark, report, tmp_path):
    rows = [(1, "a@b.co password=hunter22"), (1, "a@b.co password=hunter22"), (1, "other"), (None, "no id"), (None, None)]
    for name, found in (("none", []), ("some", rows)):
        spark.createDataFrame(found, "doc_id long, text string").write.parquet(str(tmp_path / name / "documents.parquet"))
        got = [r.doc_id for r in report(spark, str(tmp_path / name)).collect()]
        assert sorted(map(str, got)) == sorted(str(r[0]) for r in found)


def test_personal_data_equals_plain_patterns(spark, sf0001, tmp_path):
    _same_spans(spark, sf0001, tmp_path, personal_data.personal_data_report, PERSONAL)


def test_secrets_equal_plain_patterns(spark, sf0001, tmp_path):
    _same_spans(spark, sf0001, tmp_path, secrets.secret_report, SECRET)


def test_account_numbers_and_context(spark):
    texts = ["GB82 WEST 1234 5698 7654 32 is", "GB83 WEST 1234 5698 7654 32", "DE89370400440532013000", "pay by card 4111111111111111", "order 4111111111111111"]
    got = personal_data.find_personal_data(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[(s.kind, s.start, s.end) for s in r.spans] for r in got] == [
        [("iban", 0, 27)], [], [("iban", 0, 22)], [("card", 12, 28)], [("card", 6, 22)]]
    assert got[3].spans[0].score > got[4].spans[0].score


def _der(tag, content):
    size = len(content)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")) + content


def test_structure_confirms_keys_and_tokens():
    numbers = b"".join(_der(2, bytes([i]) * n) for i, n in enumerate([1, 64, 3, 64, 32, 32, 32, 32, 32]))
    key = _der(0x30, numbers)
    lines = re.sub("(.{64})", r"\1\n", b64encode(key).decode())
    assert [x[0] for x in secrets.find_in_text(f"-----BEGIN-----\n{lines}\n-----END-----")] == ["private_key"]
    assert "private_key" in [x[0] for x in secrets.find_in_text(key.hex())]
    assert not secrets.is_private_key(key[:-1]) and not secrets.is_private_key(key + b"\0")
    header = urlsafe_b64encode(json.dumps({"alg": "HS256", "typ": "JWT"}).encode()).decode().rstrip("=")
    assert [x[0] for x in secrets.find_in_text(f"x {header}.e30.c2ln y")] == ["signed_token"]
    assert secrets.find_in_text("abcdefghijklmnop.abcdef.abcdef") == []


def test_private_keys_end_where_their_bytes_end():
    """The keys are made up: the right structure around constant bytes."""
    p256 = _der(0x30, _der(2, b"\0") + _der(0x30, _der(6, b"*" * 7) + _der(6, b"*" * 8)) + _der(4, b"k" * 108))
    ed25519 = _der(0x30, _der(2, b"\0") + _der(0x30, _der(6, b"+ep")) + _der(4, _der(4, b"k" * 32)))
    rsa = _der(0x30, b"".join(_der(2, b"\1" * n) for n in [1, 129, 3, 128, 65, 65, 64, 64, 64]))
    field = lambda content: len(content).to_bytes(4, "big") + content
    openssh = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + b"\0\0\0\1" + field(b"p" * 51) + field(b"k" * 136)
    assert len(p256) % 3 == len(ed25519) % 3 == 0  # no padding
    for key in (p256, ed25519, rsa, openssh):
        plain = b64encode(key).decode()
        lines = re.sub("(.{64})(?=.)", r"\1\n", plain)
        for before, body, after in [
            ("-----BEGIN PRIVATE KEY-----\n", lines, "\n-----END PRIVATE KEY-----\n"), ("", lines, "\nprose follows"), ("KEY=", plain, "\nNEXT=1"),
            ('KEY="-----BEGIN PRIVATE KEY-----\\n', lines.replace("\n", "\\n"), '\\n-----END PRIVATE KEY-----\\n"'),
            ("key: |\n  ", lines.replace("\n", "\n  "), "\n  -----END"), ("x ", key.hex(), "\n-----END"), (plain + "\n", plain, "\n" + plain),
        ]:
            found = [x[1:] for x in secrets.find_in_text(before + body + after) if x[0] == "private_key"]
            assert (len(before), len(before + body)) in found and len(found) == (3 if before == plain + "\n" else 1), (before, found)


def test_benchmark_passages_with_replaced_words(spark, odd_docs, no_docs):
    item = words(100, 24).split()
    replaced = [w if i % 7 else f"q{i}" for i, w in enumerate(item)]
    half = item[:6] + [f"q{i}" for i in range(18)]
    docs = spark.createDataFrame(
        [(1, "x y " + " ".join(item).upper() + " z"), (2, " ".join(["a", *replaced, "b"])), (3, " ".join(half)), (4, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert set(got) == {1, 2} and (got[1].item_id, got[1].start, got[1].words, got[1].equal_words) == (7, 2, 24, 24)
    left = decontamination.drop_leaking_documents(odd_docs, benchmark)  # the two long texts have the item in them
    assert left.columns == odd_docs.columns and left.exceptAll(odd_docs.where("doc_id is null or doc_id not in (6, 7)")).count() == 0
    assert left.count() == odd_docs.count() - 2
    assert decontamination.drop_leaking_documents(no_docs, benchmark).count() == 0
    assert decontamination.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def _overlaps(text, item):
    """Whether any stretch of any alignment has enough words and enough equal ones."""
    least = min(12, len(item))
    for begin in range(-len(item), len(text)):
        pairs = [text[begin + i] == w for i, w in enumerate(item) if 0 <= begin + i < len(text)]
        if sum(pairs) >= 0.75 * least and any(
                sum(pairs[a:b]) >= 0.75 * (b - a) for a in range(len(pairs)) for b in range(a + least, len(pairs) + 1)):
            return True
    return False


def test_benchmark_overlaps_equal_brute_force(spark, monkeypatch):
    """Made-up texts: items that share a phrase, and documents with whole, partly replaced and cut items."""
    monkeypatch.setattr(decontamination, "_COMPARED", 100)
    rng = random.Random(5)
    shared = words(0, 8).split()
    items = {i: rng.choices(words(0, 400).split(), k=rng.choice([6, 9, 20, 30])) + shared * (i % 2) for i in range(25)}
    docs = {}
    for i in range(120):
        part = list(items[i % 25])
        for at in rng.sample(range(len(part)), len(part) * (i % 4) // 8):
            part[at] = "replaced"
        docs[i] = rng.choices(words(0, 400).split(), k=i % 9) + part[i % 5 :] + rng.choices(words(0, 400).split(), k=5) + shared * (i % 3)
    table = lambda rows, key: spark.createDataFrame([(i, " ".join(t)) for i, t in rows.items()], f"{key} long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(table(docs, "doc_id"), table(items, "item_id")).collect()}
    want = {(d, i) for d, text in docs.items() for i, item in items.items() if _overlaps(text, item)}
    assert got <= want and len(want) > 60
    # A seed needs five equal words in one of its patterns, which a very short item with a replaced word may not have.
    assert all(len(items[i]) < 12 and "replaced" in docs[d] for d, i in want - got) and len(got) >= 0.95 * len(want)


def test_site_records_equal_plain_sums(spark):
    rng = random.Random(2)
    rows = [(f"h{rng.randrange(6)}", f"p{rng.randrange(3)}", rng.random() ** (1 + k % 3), rng.random() / 9) for k in range(400)]
    rates = {"good": 0.4, "toxic": 0.05}
    got = quality.site_posteriors(spark.createDataFrame(rows, "host string, path string, good double, toxic double"), rates).collect()

    def strength(groups, rate):
        total = sum(map(len, groups))
        spread = sum(len(g) * (sum(g) / len(g) - rate) ** 2 for g in groups) / total
        return min(max(rate * (1 - rate) / max(spread - rate * (1 - rate) * len(groups) / total, 1e-9) - 1, 1), 1e6)

    assert len(got) == len({r[:2] for r in rows})
    for k, (name, rate) in enumerate(rates.items(), 2):
        hosts, paths = defaultdict(list), defaultdict(list)
        for r in rows:
            hosts[r[0]].append(r[k])
            paths[r[:2]].append(r[k])
        a, b = strength(hosts.values(), rate), strength(paths.values(), rate)
        for r in got:
            own, host = paths[r.host, r.path], hosts[r.host]
            assert r.n == len(own) and r[name] == pytest.approx(sum(own)) and r[f"{name}_strength"] == pytest.approx(b)
            assert r[f"{name}_host"] == pytest.approx((sum(host) + a * rate) / (len(host) + a))


def test_quality_on_held_out_labels(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    got = quality.assess(docs, labels.where("doc_id % 3 != 0"))
    rows = got.join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    right = sum(r.kept == (r.quality == 1 and r.toxic == 0) for r in rows) / len(rows)
    assert right > 0.9, right


def test_quality_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1, 0), (None, 0, 1), (2, None, 0)], "doc_id long, quality int, toxic int")
    assert quality.drop_poor_documents(odd_docs, labels).count() == odd_docs.count()
    assert quality.drop_poor_documents(odd_docs, labels.limit(0)).columns == odd_docs.columns
    assert quality.drop_poor_documents(no_docs, labels).count() == 0
