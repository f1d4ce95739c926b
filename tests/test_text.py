import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from glossa.functions.text import clean_text, tokenize

CASES = [
    ("Hello, World!", "hello world", ["hello", "world"]),
    ("  A -- b\t\n", "a  b", ["a", "b"]),
    ("don't re-run", "dont rerun", ["dont", "rerun"]),
    ("U.S. \\$7.7 bn", "us 77 bn", ["us", "77", "bn"]),
    ("Crème brûlée", "crme brle", ["crme", "brle"]),
    ("a\xa0b", "a\xa0b", ["a", "b"]),
    ("a\x1cb", "a\x1cb", ["a", "b"]),
    ("a​b", "ab", ["ab"]),
    ("İK", "ik", ["ik"]),
    ("<pad> <unk>", "pad unk", ["pad", "unk"]),
    ("!!!", "", []),
    ("", "", []),
    (None, "", []),
    ("　x y\u0085", "x y", ["x", "y"]),
]


#: Code points that separate tokens.
WHITESPACE = [*range(9, 14), *range(28, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@pytest.fixture(scope="module")
def cleaned(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, t string")
    out = df.select("i", clean_text("t").alias("c")).withColumn("tok", tokenize("c")).orderBy("i").collect()
    return out


def test_clean_and_tokenize_cases(cleaned):
    for row, (_, want_clean, want_tokens) in zip(cleaned, CASES):
        assert row["c"] == want_clean
        assert row["tok"] == want_tokens


def test_every_character_separates_or_disappears(spark):
    codes = [c for c in range(0x80, 0x3100) if c not in (0x130, 0x212A)]  # these two have ASCII letters in lower case
    rows = spark.createDataFrame([(c, f"a{chr(c)}b") for c in [*codes, *range(9, 14), *range(28, 33)]], "c int, t string")
    got = {r.c: r.k for r in rows.select("c", tokenize(clean_text("t")).alias("k")).collect()}
    assert {c for c, k in got.items() if k == ["a", "b"]} == set(WHITESPACE)
    assert all(k in (["a", "b"], ["ab"]) for k in got.values())


def test_clean_is_idempotent(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    rows = df.select(clean_text("t").alias("a"), clean_text(clean_text("t")).alias("b")).collect()
    assert all(r["a"] == r["b"] for r in rows)


def test_no_python_udf_in_text_plan(spark):
    df = spark.createDataFrame([("x y",)], "t string").select(tokenize(clean_text("t")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_a_text_is_cleaned_once_for_its_tokens(spark):
    df = spark.createDataFrame([("x y",)], "t string").select(tokenize(clean_text("t")).alias("tokens"))
    assert df._jdf.queryExecution().optimizedPlan().toString().count("lower(") == 1


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40), min_size=1, max_size=60))
def test_property_tokens_are_plain_words_of_the_cleaned_text(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    allowed = set("abcdefghijklmnopqrstuvwxyz0123456789")
    for r in df.select("i", clean_text("t").alias("c"), tokenize(clean_text("t")).alias("k")).collect():
        assert all(k and set(k) <= allowed for k in r.k)
        assert "".join(r.k) == "".join(c for c in r.c if ord(c) not in WHITESPACE)
        assert not r.c or (ord(r.c[0]) not in WHITESPACE and ord(r.c[-1]) not in WHITESPACE)
