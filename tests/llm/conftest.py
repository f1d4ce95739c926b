import pytest

#: Rows that real tables hold besides ordinary ones: nulls, empty texts, repeated rows and ids, and columns
#: named like those that the operators add.
SCHEMA = "doc_id long, text string, lang string, source string, id long, kept boolean, key0 string"


def words(start: int, n: int) -> str:
    return " ".join(f"w{start + i}" for i in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    long_ = words(0, 30_000)
    rows = [
        (1, words(0, 40), "en", "a"), (2, words(0, 40) + " ", "en", "a"), (3, words(0, 39) + " other", None, "a"),
        (4, None, "en", None), (5, "", "en", "b"), (5, "", "en", "b"), (None, "no id here at all", "de", "b"), (None, None, None, None),
        (6, long_, "en", "b"), (7, long_.upper(), "en", "b"), (8, "two words", "en", "c"), (8, "two words", "en", "c"),
        (9, " \t\r\n", "en", "c"),
    ]
    return spark.createDataFrame([(*r, 0, None, "x") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
