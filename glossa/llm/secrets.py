"""Secrets in texts: patterns propose them, and decoded structure confirms keys and signed tokens.

Base64 and hex that could begin a private key is decoded as far as the length in its first bytes
says. It is reported as a key only if these bytes parse as a key encoding, with nested lengths that
add up. A signed token is reported only if its header is JSON that names an algorithm.
"""

from __future__ import annotations

import json
import re
from base64 import urlsafe_b64decode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glossa.session import read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{12,})\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]*")
#: The first characters of a DER sequence or an OpenSSH key in base64 or hex.
KEY_START = re.compile(r"(?:M[A-P]|b3|30|6[Ff])[A-Za-z0-9+/_-]{38}")
KEY_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
#: Between two lines of a key. Line breaks may be escaped, as in settings and JSON, and lines indented.
KEY_BREAK = re.compile(r"(?:(?:\r?\n|(?:\\r)?\\n)[\x20\t]*)?")
OPENSSH = b"openssh-key-v1\0"
#: Kinds in the order that sorts spans with the same start.
KINDS = ("assign", "access", "hex", "private_key", "signed_token")
BASE = 3
#: Every match but those of `ASSIGN` lies in a word of at least so many characters.
LEAST_WORD = 20

_FOUND = "doc_id long, spans array<struct<kind:string,start:long,end:long>>"


def _decoded(run: str, in_hex: bool) -> bytes:
    """The bytes of a hex or base64 run, as far as it is one."""
    if in_hex:
        run = re.match("(?:[0-9a-fA-F]{2})*", run)[0]
        return bytes.fromhex(run)
    run = run[: len(run) - (len(run) % 4 == 1)]
    return urlsafe_b64decode(run.replace("+", "-").replace("/", "_") + "=" * (-len(run) % 4))


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) pairs that fill `data` in DER; None if lengths don't add up."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 128:
            n = size - 128
            size, at = int.from_bytes(data[at : at + n], "big"), at + n
            if not 1 <= n <= 4:
                return None
        if at + size > len(data):
            return None
        out.append((tag, data[at : at + size]))
        at += size
    return out


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are a private key in PKCS#1, PKCS#8, SEC 1 or OpenSSH encoding."""
    if data.startswith(OPENSSH):
        at = len(OPENSSH)
        for _ in range(3):  # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 4 < len(data) and 1 <= int.from_bytes(data[at : at + 4], "big") <= 16
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = _elements(outer[0][1])
    if not inner or inner[0][0] != 0x02 or len(inner[0][1]) != 1:
        return False
    tags = [tag for tag, _ in inner]
    if tags[:9] == [0x02] * 9:
        return True
    if tags[:3] == [0x02, 0x30, 0x04]:
        algorithm = _elements(inner[1][1])
        return bool(algorithm) and algorithm[0][0] == 0x06
    return inner[0][1] == b"\x01" and tags[1:3] == [0x04, 0xA0]


def _der_size(data: bytes) -> int:
    """The length of the DER sequence that `data` begins; 0 if it begins none with a version number first."""
    n = max(data[1] - 128, 0) if len(data) > 1 else 0
    if data[:1] != b"0" or n > 4 or data[2 + n : 4 + n] != b"\x02\x01":
        return 0
    return 2 + n + (int.from_bytes(data[2 : 2 + n], "big") if n else data[1])


def _openssh_size(data: bytes) -> int:
    """The length of the OpenSSH key that `data` begins, or all of `data` if the key is cut off."""
    at, fields = len(OPENSSH), 3
    while fields and at < len(data):
        at += 4 + int.from_bytes(data[at : at + 4], "big")
        fields -= 1
    keys = int.from_bytes(data[at : at + 4], "big")
    at += 4
    while keys >= 0 and at < len(data):  # the public keys, then all private ones together
        at += 4 + int.from_bytes(data[at : at + 4], "big")
        keys -= 1
    return min(at, len(data))


def _encoded(text: str, start: int, size: int) -> tuple[str, int]:
    """Up to `size` encoded characters from `start`, without line breaks, and where they end."""
    parts, end = [], start
    while size and (line := KEY_LINE.match(text, at := KEY_BREAK.match(text, end).end(), at + size)):
        parts.append(line[0])
        end = line.end()
        size -= len(line[0])
    return "".join(parts), end


def _key_end(text: str, start: int) -> int | None:
    """Where the private key that starts there ends; None if there is none."""
    in_hex = text[start] in "36"
    characters = lambda size: 2 * size if in_hex else -(-4 * size // 3)
    head = _decoded(text[start : start + 40], in_hex)
    if head.startswith(OPENSSH):
        size = _openssh_size(_decoded(_encoded(text, start, len(text))[0], in_hex))
    else:
        size = _der_size(head)
    if not size:
        return None
    run, end = _encoded(text, start, characters(size))
    if len(run) < characters(size) or not is_private_key(_decoded(run, in_hex)):
        return None
    padding = text[end : end + (0 if in_hex else -len(run) % 4)]
    return end + len(padding) - len(padding.lstrip("="))


def private_keys(text: str) -> Iterator[tuple[int, int]]:
    """The (start, end) of each private key, whatever stands before it or follows it."""
    at = 0
    while start := KEY_START.search(text, at):
        end = _key_end(text, start.start())
        if end:
            yield start.start(), end
        at = end or start.start() + 1


def is_token_header(part: str) -> bool:
    """Whether the first part of a signed token decodes to a JSON object that names its algorithm."""
    try:
        header = json.loads(urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_in_text(text: str) -> list[tuple[str, int, int]]:
    """The spans (kind, start, end) of a text by start, then kind; positions in characters, the end exclusive."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ("passw", "secret", "token", "api")):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if max(map(len, text.split()), default=0) >= LEAST_WORD:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        found += [(start, 3, end) for start, end in private_keys(text)]
        found += [(m.start(), 4, m.end()) for m in TOKEN.finditer(text) if is_token_header(m[1])]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_in_text(t)] for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["doc_id", "spans"])


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of `docs`: doc_id and its spans (kind, start, end) by start, then kind.

    Spans of different kinds may overlap. Null texts count as empty, and repeated rows give repeated results.
    """
    return docs.select(F.col(doc_id).cast("long"), F.coalesce(F.col(text), F.lit(""))).mapInArrow(_find, _FOUND)


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of secrets of each kind and their places."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    names = KINDS[:BASE]
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in names],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*names))).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"), *[count(kind).alias(f"n_{kind}") for kind in KINDS[BASE:]])
