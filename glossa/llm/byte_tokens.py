"""Token ids of whole texts by a byte-level tokenizer, in little memory.

The definition is a JSON file of the library `tokenizers`. Where its vocabulary and way of splitting
are the common ones, `tiktoken` gives the same ids from the same vocabulary in about a third of the time,
and remembers nothing between texts. All other texts go to `tokenizers` itself: those with letters
that the two libraries may know from different versions of Unicode, those with a very long word, for which
`tiktoken` takes quadratic time, and those with an added token such as an end mark.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_WORD = 400

_RARE = re.compile(r"[^\x00-ԯ]|\s{%d}" % LONG_WORD)


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies: itself, or the next one from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class ByteTokenizer:
    """Encodes texts; with `added`, the strings of added tokens are single ids, else they are plain text."""

    def __init__(self, definition: str, added: bool):
        self.whole = Tokenizer.from_str(definition)
        self.whole.encode_special_tokens = not added
        parts = json.loads(definition)
        names = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.added = list(names) if added else []
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        entries = self.whole.get_vocab(with_added_tokens=False)
        self.bytes = [b""] * (max([*entries.values(), *names.values()]) + 1)
        for entry, i in [*entries.items(), *names.items()]:
            self.bytes[i] = entry.encode() if entry in names else bytes(byte_of[c] for c in entry)
        split, model = parts["pre_tokenizer"], parts["model"]
        common = (split["type"] == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
                  and not parts["normalizer"] and model["type"] == "BPE" and not model["dropout"])
        ranks = {self.bytes[i]: i for entry, i in entries.items() if entry not in names}
        self.fast = tiktoken.Encoding("same", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}) if common else None

    def encode(self, text: str) -> np.ndarray:
        if (self.fast is None or _RARE.search(text) or max(map(len, text.split()), default=0) >= LONG_WORD
                or any(t in text for t in self.added)):
            return np.array(self.whole.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
        return np.array(self.fast.encode_ordinary(text), np.int64)


@lru_cache(maxsize=2)
def loaded(definition: str, added: bool = True) -> ByteTokenizer:
    """The tokenizer, kept from one task of a process to the next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core already
    return ByteTokenizer(definition, added)


def token_count(tokenizer: str, text: str = "text") -> Column:
    """The number of ids of a text, with one more for the end of the document. `tokenizer` is a JSON definition."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode = loaded(tokenizer).encode
        return pa.array([len(encode(t.as_py() or "")) + 1 for t in texts], pa.int64())

    return count(F.col(text))


def read_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The JSON definition `byte_bpe_50k.json` in the given folder, or else in the folder `TOKENIZER_DIR`."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()
