"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words set the score.

Everything runs as DataFrame expressions on one row at a time, without a shuffle. Splitting a text
at a pattern gives the stretches between the matches, so that lengths add up to positions in
characters and the neighbouring words are at hand. The patterns never try a stretch of text twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glossa.session import read_table

#: Characters on either side of a match that are searched for telling words.
CONTEXT = 40

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, the score of a match, and words that raise or lower it."""

    name: str
    pattern: str
    score: float
    raised_by: str
    lowered_by: str


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.8,
         "mail|contact|write to", "noreply|no-reply"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.5, r"\bip\b|address|host|server|login", "version|release|section"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.6, "card|visa|master|credit|payment", "isbn|order|tracking|serial"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, "phone|call|tel|mobile|fax", "score|total"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}+|(?:\x20[A-Z0-9]{4}){2,7}+(?:\x20[A-Z0-9]{1,3})?+)(?![A-Za-z0-9])",
         0.9, "iban|account|bank|transfer", "example"),
)
#: The kinds whose spans are counted and hashed on their own; the others add to them.
BASE = ("email", "ip", "card", "phone")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def mod97(value: Column) -> Column:
    """The remainder of an account number by 97: first four characters moved to the end, A-Z read as 10-35."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 1000), F.substring(plain, 1, 4))
    code = lambda c: F.ascii(c)
    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), lambda total, c: F.when(
        code(c) < 58, (total * 10 + code(c) - 48) % 97).otherwise((total * 100 + code(c) - 55) % 97))


def _confirmed(kind: str, value: Column) -> Column:
    """Whether a match of the pattern is what it looks like."""
    digits = _digits(value)
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return mod97(value) == 1
    return F.lit(True)


def _spans(text: str, kind: Kind, rank: int) -> Column:
    """The confirmed matches of one kind, in order: start, rank, name, end, score."""
    between = F.split(F.col(text), kind.pattern, -1)
    matches = F.regexp_extract_all(F.col(text), F.lit(kind.pattern), F.lit(0))
    shape = "struct<at:int,found:array<struct<start:int,rank:int,kind:string,end:int,score:double>>>"
    parts = F.transform(matches, lambda value, i: F.struct(
        value.alias("value"), F.get(between, i).alias("before"), F.get(between, i + 1).alias("after")))

    def add(state: Column, part: Column) -> Column:
        value, start = part["value"], state["at"] + F.length(part["before"])
        near = F.lower(F.concat(F.right(part["before"], F.lit(CONTEXT)), F.lit(" "), F.left(part["after"], F.lit(CONTEXT))))
        score = F.lit(kind.score) + F.when(near.rlike(kind.raised_by), 0.1).otherwise(0.0) - F.when(
            near.rlike(kind.lowered_by), 0.3).otherwise(0.0)
        end = start + F.length(value)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"), end.alias("end"),
                        F.round(score, 2).alias("score"))
        return F.struct(end.alias("at"), F.when(
            _confirmed(kind.name, value), F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found")).cast(shape)

    empty = F.struct(F.lit(0).alias("at"), F.array().alias("found")).cast(shape)
    return F.when(F.size(matches) > 0, F.aggregate(parts, empty, add)["found"]).otherwise(empty["found"])


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of `docs`: doc_id, text and `spans`, sorted by start and kind.

    A span has kind, start, end (in characters, the end exclusive) and a score between 0 and 1;
    spans of different kinds may overlap. Null texts count as empty, and repeated rows give repeated results.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = found.select("*", *[_spans("text", kind, i).alias(f"_{kind.name}") for i, kind in enumerate(KINDS)])
    return found.select("doc_id", "text", F.array_sort(F.concat(*[f"_{kind.name}" for kind in KINDS])).alias("spans"))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of spans of each kind, their places and the highest score."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE], F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"), count("iban").alias("n_iban"),
        F.array_max(F.transform("spans", lambda s: s["score"])).alias("top_score"))
