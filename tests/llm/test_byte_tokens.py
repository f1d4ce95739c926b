"""The quick way to encode a text against the tokenizer's own."""

import random

import pytest

from glossa.llm.byte_tokens import LONG_WORD, loaded, read_tokenizer, token_count


@pytest.mark.parametrize("added", [True, False])
def test_ids_equal_the_tokenizer_library(added):
    ours, pick = loaded(read_tokenizer(), added), random.Random(3)
    texts = ["", " ", "a" * LONG_WORD * 3, " " * LONG_WORD * 2 + "x", "end<|endoftext|>of it", "it's we'll 12th ½ ٣", "\U0001f600 你好 \x85 ᠎."]
    texts += ["".join(chr(pick.choice([pick.randrange(0x530), pick.randrange(32, 127), 32, 10])) for _ in range(pick.randrange(40)))
              for _ in range(20_000)]
    for text in texts:
        assert ours.encode(text).tolist() == ours.whole.encode(text, add_special_tokens=False).ids
    assert (50256 in ours.encode(texts[4])) == added


def test_count_has_the_end_of_each_text(spark):
    docs = spark.createDataFrame([(1, "hello there"), (2, None), (3, "")], "n long, text string")
    assert [r[0] for r in docs.orderBy("n").select(token_count(read_tokenizer())).collect()] == [3, 1, 1]
