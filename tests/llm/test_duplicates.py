"""Exact and near duplicates and repeated passages against brute force."""

from collections import Counter, defaultdict
from hashlib import sha256
from time import perf_counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from glossa.llm import exact_dedup, line_dedup, near_dedup, shingles
from glossa.llm.components import components
from glossa.session import read_table


def _exact(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups["".join((text or "").split())].append((-len(text or ""), i))
    return {i: (min(v)[1], len(v), sha256(k.encode()).hexdigest()) for k, v in groups.items() for _, i in v}


@pytest.mark.parametrize("table_bytes", [64 << 20, 2000])
def test_exact_duplicates_equal_brute_force(spark, sf0001, table_bytes):
    docs = read_table(spark, sf0001, "documents")
    got = exact_dedup.exact_duplicates(docs, table_bytes=table_bytes).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in got} == _exact(docs.select("doc_id", "text").collect())
    assert len(got) == docs.count() and all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_exact_duplicates_need_few_rounds(spark, monkeypatch):
    """Content of a hundred times what all tables of the usual number of tasks hold together."""
    rounds, write = [], exact_dedup.written
    monkeypatch.setattr(exact_dedup, "written", lambda df, name: rounds.append(name) or write(df, name))
    docs = spark.range(4000).select((F.col("id") % 3900).alias("doc_id"), F.repeat(F.sha2((F.col("id") % 3900).cast("string"), 256), 3).alias("text"))
    found = exact_dedup.exact_duplicates(docs, table_bytes=1000)
    assert found.where("group_size = 2").count() == 200 and found.count() == 4000
    assert sum(name.startswith("bucket") for name in rounds) <= 3


def test_exact_duplicates_of_odd_rows(odd_docs, no_docs):
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(odd_docs).where("doc_id is not null").collect()}
    assert (got[1].keep_id, got[1].group_size, got[2].kept) == (2, 2, True)
    assert got[4].group_size == 5 and got[4].keep_id == 9  # null, empty and blank texts are equal
    left = exact_dedup.drop_exact_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter([2, 3, 9, None, 6, 7, 8])
    assert exact_dedup.drop_exact_duplicates(no_docs).count() == 0


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").select("doc_id", "text").collect()
    sets, root = {r.doc_id: _shingles(r.text) for r in docs}, {r.doc_id: r.doc_id for r in docs}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    got = near_dedup.near_duplicate_report(spark, sf0001).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    left = near_dedup.drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter([1, 4, 5, None, None, 6, 8, 9])
    assert near_dedup.drop_near_duplicates(no_docs).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    both, one, two = (rng.integers(0, 1 << 63, n, np.uint64) for n in (300, 50, 50))
    sets = [np.concatenate([both, one]), np.concatenate([both, two])]
    values = near_dedup._signatures(sets)
    assert abs((values[0] == values[1]).mean() - 0.75) < 0.16
    assert sorted(near_dedup._signatures([one[:1]])[0] >> 24) == list(range(128))  # one element visits every register once


def test_word_hashes_do_not_depend_on_slices(monkeypatch):
    texts = pa.array(["a bb  ccc", "", "DDD\teé\n", "ab", "x" * 300 + " y"], pa.string()).cast(pa.binary())
    whole = shingles.word_hashes(texts)
    monkeypatch.setattr(shingles, "SLICE_BYTES", 3)
    cut = shingles.word_hashes(texts)
    assert (whole[0] == cut[0]).all() and whole[1].tolist() == cut[1].tolist() == [0, 3, 3, 5, 6, 8]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 30)] + [(29, 500)]
    got = dict(components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect())
    assert got == {**{i: 100 for i in range(101, 161)}, **{i: 1 for i in [*range(2, 30), 500]}}


def test_repeated_passages_lose_nothing(spark, sf0001):
    docs = {r.doc_id: r.text or "" for r in read_table(spark, sf0001, "documents").collect()}
    got = {r.doc_id: r for r in line_dedup.repeated_passage_report(spark, sf0001).collect()}
    seen = set()
    for i in sorted(docs):
        lines = docs[i].split("\n")
        assert all(lines[k].strip() in seen for k in got[i].removed)
        assert (got[i].text or "").split("\n") == [x for k, x in enumerate(lines) if k not in got[i].removed] or len(got[i].removed) == len(lines)
        seen |= {x.strip() for x in lines}
    assert sum(len(r.removed) for r in got.values()) > 0


def test_every_repeated_passage_is_removed(spark, sf0001):
    """Also those whose lines all stand alone in earlier documents, in another order, or after a longer line."""
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(7)) for x in "abcd")
    long_, x, y, z = " ".join(f"l{i}" for i in range(12)), "x", "y", "z"
    made = [[a], [b], [a, b, x, y, z], [x, y, z, a, b], [long_], [long_, d], [c, long_, d], [b, a]]
    rows = [(r.doc_id, r.text) for r in read_table(spark, sf0001, "documents").collect()] + [(10**9 + i, "\n".join(m)) for i, m in enumerate(made)]
    got = {r.doc_id: r.removed for r in line_dedup.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    seen = set()
    for doc_id, text in sorted(rows):
        lines = [(k, line.strip(" \t\r\v\f")) for k, line in enumerate((text or "").split("\n")) if line.strip(" \t\r\v\f")]
        runs = [lines[i:j] for i in range(len(lines)) for j in range(i + 1, min(i + 12, len(lines)) + 1)]
        runs = [r for r in runs if sum(len(line.split()) for _, line in r) >= 12]
        texts = [tuple(line for _, line in r) for r in runs]
        assert got[doc_id] == sorted({k for r, t in zip(runs, texts) if t in seen for k, _ in r}), doc_id
        seen |= set(texts)
    assert got[10**9 + 3] == [3, 4] and got[10**9 + 6] == [1, 2]


def test_repeated_passages_of_odd_rows(spark, odd_docs, no_docs):
    line = " ".join("abcdefghijklmn")
    docs = spark.createDataFrame([(1, f"x\n{line}\ny"), (2, f"{line}\nz\n{line}"), (3, "x\ny"), (4, None)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_passages(docs).collect()}
    assert got == {1: f"x\n{line}\ny", 2: "z", 3: "x\ny", 4: None}
    assert line_dedup.without_repeated_passages(odd_docs).count() == odd_docs.count()
    assert line_dedup.without_repeated_passages(no_docs).count() == 0


def test_the_alignment_decides_what_goes(monkeypatch):
    """Random documents: exactly the lines of common runs go, and none without the alignment."""
    rng = np.random.default_rng(5)
    for _ in range(300):
        a, b = rng.integers(0, 6, 15).tolist(), rng.integers(0, 6, 15).tolist()
        size = rng.integers(1, 9, 6).tolist()
        spans = [(i, j) for i in range(15) for j in range(i + 1, 16) if sum(size[x] for x in b[i:j]) >= 12]
        shared = {tuple(a[i:j]) for i in range(15) for j in range(i + 1, 16)}
        want = sorted({k for i, j in spans if tuple(b[i:j]) in shared for k in range(i, j)})
        assert line_dedup._removed(a, b, [size[x] for x in b], 12) == want
    monkeypatch.setattr(line_dedup, "patience_diff", lambda a, b: [])
    assert line_dedup._removed([1, 2], [1, 2], [9, 9], 12) == []


def test_time_grows_with_the_lines():
    """Equal documents, and one long line that repeats thousands of times."""
    def seconds(n):
        start = perf_counter()
        assert len(line_dedup._removed(list(range(n)), list(range(n)), [5] * n, 12)) == n
        assert len(line_dedup._removed([7], [7, 8] * (n // 2), [12, 1] * (n // 2), 12)) == n // 2
        return perf_counter() - start

    seconds(1000)
    assert min(seconds(40_000) for _ in range(3)) < 4 * min(seconds(20_000) for _ in range(3))


def test_patience_diff_is_a_common_subsequence():
    rng = np.random.default_rng(2)
    for _ in range(50):
        a, b = rng.integers(0, 12, 20).tolist(), rng.integers(0, 12, 20).tolist()
        pairs = line_dedup.patience_diff(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))


def test_different_texts_under_one_id_both_stay(spark):
    words = [f"w{i}" for i in range(40)]
    rows = [(1, " ".join(words), "a", "x"), (1, " ".join(reversed(words)), "b", "x"), (2, " ".join([*words, "end"]), "c", "x"), (None, None, "d", "x")]
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, row string, id string"))
    assert kept.columns == ["doc_id", "text", "row", "id"]
    assert len({r.row for r in kept.collect()} & {"a", "c"}) == 1 and {r.row for r in kept.collect()} >= {"b", "d"} and kept.count() == 3
