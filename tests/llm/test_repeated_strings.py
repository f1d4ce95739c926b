"""Removed bytes against a dictionary of all strings. All texts are made up for the tests."""

import random
from collections import Counter

import pytest

from glossa.llm import repeated_strings as rs


def expected(texts, length):
    texts = [(t or "").encode() for t in texts]
    times = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if times[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        out.append((len(t), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), bytes(c for c, g in zip(t, gone) if not g)))
    return out


def found(spark, texts, length, **bounds):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string").repartition(3)
    return [(r.n_bytes, sum(r.ends) - sum(r.starts), len(r.starts), bytes(r.kept))
            for r in sorted(rs.without_repeated_strings(rows, length=length, **bounds).collect())]


def edited_texts(pick, copies):
    """Copies with changed letters, passages inside other texts, runs of one letter, and odd rows."""
    letters = lambda n: "".join(pick.choice("abcdé \n") for _ in range(n))
    base, passage = letters(900), letters(260)
    texts = [base, base, None, "", "short", "a" * 700, "ab" * 300, letters(3000)]
    for _ in range(copies):
        changed = list(base)
        for _ in range(pick.randrange(9)):
            changed[pick.randrange(len(changed))] = "#"
        texts += ["".join(changed), letters(pick.randrange(300)) + passage[pick.randrange(90) :] + letters(pick.randrange(300))]
    return texts


@pytest.mark.parametrize("length, piece, group", [(200, 1 << 20, 4096), (40, 700, 3), (200, 1000, 2)])
def test_removal_equals_a_dictionary_of_all_strings(spark, length, piece, group):
    texts = edited_texts(random.Random(length + piece), 25)
    assert found(spark, texts, length, piece=piece, group=group) == expected(texts, length)


def test_rows_without_id_and_repeats(spark):
    text = "".join(random.Random(2).choice("abcdefgh") for _ in range(300))
    rows = spark.createDataFrame([(None, text), (None, text), (1, text[:199]), (2, None)], "doc_id long, text string")
    assert sorted((r.n_bytes, len(r.kept)) for r in rs.without_repeated_strings(rows).collect()) == [(0, 0), (199, 199), (300, 0), (300, 0)]


def test_empty_table(spark):
    assert rs.without_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).collect() == []
